"""Which series changed between two states of the ledger.

The two gap-free panels are never built. Within the days both cover, only days
with charges can differ; outside them, every day is new, so the two day ranges
say how many there are. One aggregation per entity and day gives all of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.functions.columns import round_money
from ledgercast.operators.panel import charges

ENTITY = "billing_entity"
DEFAULT_DAYS = 30


def default_since(ledger: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    """One row: ``since``, exactly ``days`` days before the latest load."""
    return ledger.agg((F.max("loaded_at") - F.expr(f"INTERVAL {int(days)} DAYS")).alias("since"))


def restated_series(ledger: DataFrame, since: Column | None = None) -> DataFrame:
    """Series whose daily panel differs from the one built of the rows loaded before ``since``.

    Returns ``billing_entity``, ``is_new`` (nothing of it was there before),
    ``n_changed`` days with the first and last of them, and ``amount_change``.
    A day is changed if it is new in the panel, days without charges included,
    or if its amount or charge count differ. ``since`` is a timestamp, by
    default 30 days before the latest load. Rows without entity or posted date
    change nothing.
    """
    if since is None:
        rows = ledger.crossJoin(F.broadcast(default_since(ledger)))  # one row
    else:
        rows = ledger.withColumn("since", since)
    early = F.coalesce(F.col("loaded_at") < F.col("since"), F.lit(False))
    once = charges(rows.withColumn("early", early), "early").groupBy(
        "charge_id", ENTITY, "ds", "amount", "charge_count").agg(F.bool_or("early").alias("early"))
    before = lambda column: F.coalesce(F.sum(F.when(F.col("early"), F.col(column))), F.lit(0))
    days = (once.groupBy(ENTITY, "ds")
            .agg(F.sum("amount").alias("amount"), before("amount").alias("amount_before"),
                 F.sum("charge_count").alias("n"), before("charge_count").alias("n_before"),
                 F.bool_or("early").alias("known")))
    known = lambda how: how(F.when(F.col("known"), F.col("ds")))
    day = F.when((F.col("amount") != F.col("amount_before")) | (F.col("n") != F.col("n_before")), F.col("ds"))
    within = F.col("ds").between(F.col("first_known"), F.col("last_known"))
    spans = days.groupBy(ENTITY).agg(
        F.min("ds").alias("first"), F.max("ds").alias("last"),
        known(F.min).alias("first_known"), known(F.max).alias("last_known"),
        F.sum(F.col("amount") - F.col("amount_before")).alias("change"))
    inside = (days.withColumn("day", day).where("day is not null").join(spans.select(ENTITY, "first_known", "last_known"), ENTITY)
              .where(within).groupBy(ENTITY)
              .agg(F.count("*").alias("n_inside"), F.min("ds").alias("first_inside"), F.max("ds").alias("last_inside")))
    length = lambda a, b: F.coalesce(F.datediff(b, a) + 1, F.lit(0))
    is_new = F.col("first_known").isNull()
    n_changed = (length("first", "last") - length("first_known", "last_known") + F.coalesce("n_inside", F.lit(0))).cast("long")
    # The earliest changed day is the start of an extension to the front, else one within, else the day after the old end.
    first = (F.when(is_new | (F.col("first") < F.col("first_known")), F.col("first"))
             .otherwise(F.coalesce("first_inside", F.date_add("last_known", 1))))
    last = (F.when(is_new | (F.col("last") > F.col("last_known")), F.col("last"))
            .otherwise(F.coalesce("last_inside", F.date_sub("first_known", 1))))
    return (spans.join(inside, ENTITY, "left").withColumn("n_changed", n_changed).where("n_changed > 0")
            .select(ENTITY, is_new.alias("is_new"), "n_changed", first.alias("first_changed"), last.alias("last_changed"),
                    round_money(F.col("change")).alias("amount_change")))


def _panel_sql(name: str, where: str) -> str:
    return f"""
{name}_sums AS (
  SELECT billing_entity, ds, SUM(amount) AS y, SUM(charge_count) AS charge_count FROM (
    SELECT DISTINCT charge_id, billing_entity, CAST(posted_date AS DATE) AS ds,
           CAST(COALESCE(total_charge, 0) AS DECIMAL(18,2)) AS amount, COALESCE(charge_count, 0) AS charge_count
    FROM charge_ledger WHERE billing_entity IS NOT NULL AND posted_date IS NOT NULL AND {where}) GROUP BY 1, 2),
{name}_panel AS (
  SELECT d.billing_entity, d.ds, COALESCE(s.y, 0) AS y, COALESCE(s.charge_count, 0) AS charge_count
  FROM (SELECT billing_entity, CAST(UNNEST(generate_series(MIN(ds), MAX(ds), INTERVAL 1 DAY)) AS DATE) AS ds
        FROM {name}_sums GROUP BY 1) d LEFT JOIN {name}_sums s USING (billing_entity, ds))"""


RESTATED_SERIES_SQL = f"""
WITH {_panel_sql('after', 'true')},
{_panel_sql('before', "loaded_at < (SELECT MAX(loaded_at) - INTERVAL 30 DAY FROM charge_ledger)")},
days AS (
  SELECT a.billing_entity, a.ds, a.y - COALESCE(b.y, 0) AS change,
         b.ds IS NULL OR a.y <> b.y OR a.charge_count <> b.charge_count AS changed
  FROM after_panel a LEFT JOIN before_panel b USING (billing_entity, ds))
SELECT billing_entity, billing_entity NOT IN (SELECT billing_entity FROM before_panel) AS is_new,
       COUNT(*) FILTER (WHERE changed) AS n_changed, MIN(ds) FILTER (WHERE changed) AS first_changed,
       MAX(ds) FILTER (WHERE changed) AS last_changed, CAST(ROUND_EVEN(SUM(change), 2) AS DOUBLE) AS amount_change
FROM days GROUP BY 1 HAVING COUNT(*) FILTER (WHERE changed) > 0"""
