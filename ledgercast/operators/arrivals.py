"""Estimate the final charges of recent days from what has arrived so far."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgercast.functions.columns import round_money
from ledgercast.operators.panel import charges

ENTITY = "billing_entity"
RECENT_DAYS = 180


def arrival_curve(known: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Share of charges that have arrived ``age`` days after their posted day, for ages 0 to ``days`` - 1.

    Learned from the known charges that are at least ``days`` days old, over
    all entities. The window holds one row per age.
    """
    old = known.where(F.col("age") >= days)
    arrived = old.groupBy(F.least(F.col("lag"), F.lit(days)).cast("int").alias("age")).agg(F.count("*").alias("n"))
    ages = known.sparkSession.range(days + 1).select(F.col("id").cast("int").alias("age"), F.lit(0).cast("long").alias("n"))
    upto = Window.orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.orderBy("age").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (arrived.unionByName(ages).groupBy("age").agg(F.sum("n").alias("n"))
            .select("age", F.try_divide(F.sum("n").over(upto), F.sum("n").over(everything)).alias("share")))


def complete_recent_days(ledger: DataFrame, as_of: Column | None = None, days: int = RECENT_DAYS) -> DataFrame:
    """Known and expected charges of each entity on the ``days`` days that end with ``as_of``.

    ``as_of`` is a date, by default the latest posted day. Only charges posted
    and loaded by then count, so later loads change nothing. ``y_expected`` is
    the known sum divided by the share of charges that usually has arrived at
    that age; it is null while no charge is old enough to tell, or none came so soon.
    """
    rows = charges(ledger.withColumn("loaded", F.to_date("loaded_at")), "loaded").distinct()
    if as_of is None:
        rows = rows.crossJoin(F.broadcast(charges(ledger).agg(F.max("ds").alias("as_of"))))  # one row
    else:
        rows = rows.withColumn("as_of", as_of)
    known = (rows.where((F.col("ds") <= F.col("as_of")) & (F.col("loaded") <= F.col("as_of")))
             .withColumn("age", F.datediff("as_of", "ds")).withColumn("lag", F.greatest(F.datediff("loaded", "ds"), F.lit(0))))
    recent = known.where(F.col("age") < days).groupBy(ENTITY, "ds", "age").agg(F.sum("amount").alias("amount"))
    y = round_money(F.col("amount"))
    return (recent.join(F.broadcast(arrival_curve(known, days)), "age")  # one row per age
            .select(ENTITY, "ds", "age", y.alias("y_known"), "share", F.try_divide(y, F.col("share")).alias("y_expected")))


COMPLETE_RECENT_DAYS_SQL = """
WITH once AS (
  SELECT DISTINCT charge_id, billing_entity, CAST(posted_date AS DATE) AS ds, CAST(loaded_at AS DATE) AS loaded,
         CAST(COALESCE(total_charge, 0) AS DECIMAL(18,2)) AS amount
  FROM charge_ledger WHERE billing_entity IS NOT NULL AND posted_date IS NOT NULL),
known AS (
  SELECT *, CAST(datediff('day', ds, as_of) AS INT) AS age, greatest(datediff('day', ds, loaded), 0) AS lag
  FROM once, (SELECT MAX(ds) AS as_of FROM once) WHERE ds <= as_of AND loaded <= as_of),
recent AS (SELECT billing_entity, ds, age, CAST(ROUND_EVEN(SUM(amount), 2) AS DOUBLE) AS y_known FROM known WHERE age < 180 GROUP BY 1, 2, 3),
shares AS (SELECT r.age, AVG(CASE WHEN k.lag <= r.age THEN 1.0 ELSE 0.0 END) AS share
           FROM (SELECT DISTINCT age FROM recent) r LEFT JOIN (SELECT lag FROM known WHERE age >= 180) k ON true GROUP BY 1)
SELECT billing_entity, ds, age, y_known, share, y_known / NULLIF(share, 0) AS y_expected FROM recent JOIN shares USING (age)"""
