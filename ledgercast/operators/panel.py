"""Panel shaping: from ledger rows to gap-free daily series per entity.

Ledger volume only matters in the first aggregation, which moves each charge
once; from there on the data is entities x days. Every later window is
partitioned by the entity, so a hot entity costs at most one series of days,
never its share of ledger rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgercast.config import TOTAL_LABEL
from ledgercast.functions.columns import money, round_money
from ledgercast.session import cut_lineage

ENTITY = "billing_entity"
# Parts in which the charges of a day are summed for an entity with very many.
DAY_PARTS = 16
#: Charges that one task compares to drop copies: some 50 MB of memory.
TASK_CHARGES = 1 << 18


def valid_charges(ledger: DataFrame) -> DataFrame:
    """Ledger rows that carry both an entity and a posted date."""
    return ledger.where(F.col(ENTITY).isNotNull() & F.col("posted_date").isNotNull())


def charges(ledger: DataFrame, *more: str) -> DataFrame:
    """Usable rows as ``charge_id, billing_entity, ds, amount, charge_count`` and the columns ``more``.

    Accepts the raw ledger (``posted_date``) or the clean ledger written by
    intake (``ds``).
    """
    if "posted_date" in ledger.columns:
        rows = valid_charges(ledger).withColumn("ds", F.to_date("posted_date"))
    else:
        rows = ledger.where(F.col(ENTITY).isNotNull() & F.col("ds").isNotNull())
    return (rows
            .select("charge_id", ENTITY, "ds",
                    money(F.coalesce(F.col("total_charge"), F.lit(0.0))).alias("amount"),
                    F.coalesce(F.col("charge_count"), F.lit(0)).cast("long").alias("charge_count"), *more))


def split_days(ledger: DataFrame, entity_counts: DataFrame) -> DataFrame:
    """The charges with the ``part`` of their day that they are summed in.

    ``entity_counts`` has the number of ledger rows per entity as ``count``. Only
    entities with so many that one day could burden a task have days of several parts.
    """
    most = TASK_CHARGES // DAY_PARTS
    # At most one entity per `most` ledger rows.
    large = F.broadcast(entity_counts.where(F.col("count") > most).select(ENTITY, F.lit(DAY_PARTS).alias("_parts")))
    part = F.pmod(F.hash("charge_id"), F.coalesce("_parts", F.lit(1)))
    return charges(ledger).join(large, ENTITY, "left").withColumn("part", part).drop("_parts")


def daily_sums(ledger: DataFrame) -> DataFrame:
    """Exact per-entity, per-day sums of distinct charges (days with rows only).

    The charges move once, to tasks by entity and day, and by a part of their ids
    for entities with very many. All copies of a charge meet there, and each part is
    summed before anything moves again. So the second exchange carries one row per
    entity and day, at most ``DAY_PARTS`` for those entities, however many tasks
    there are. A long ledger is dealt over more tasks than the session's setting, so
    that none has to hold more than some ``TASK_CHARGES`` charges.
    """
    entity_counts = cut_lineage(ledger.groupBy(ENTITY).count())
    tasks = -(-(entity_counts.agg(F.sum("count")).first()[0] or 0) // TASK_CHARGES)
    more = [tasks] if tasks > int(ledger.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
    once = split_days(ledger, entity_counts).repartition(*more, ENTITY, "ds", "part").distinct()
    parts = once.groupBy(ENTITY, "ds", "part").agg(
        F.sum("amount").alias("y_exact"), F.sum("charge_count").alias("charge_count"), F.count(F.lit(1)).alias("n_charges"))
    return parts.groupBy(ENTITY, "ds").agg(
        F.sum("y_exact").cast("decimal(28,2)").alias("y_exact"), F.sum("charge_count").alias("charge_count"),
        F.sum("n_charges").alias("n_charges"))


def fill_gaps(sums: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    """Every day between each key's first and last day; days without a row get null values.

    One pass over the daily sums: each row emits itself and, when the next
    day of the same key is more than a day away, the days in between. The
    window is partitioned by the key over already-aggregated days, so it
    holds at most one series of days per task, however many ledger rows the
    key has, and the ledger is scanned once.
    """
    w = Window.partitionBy(*keys).orderBy("ds")
    with_next = sums.select(*keys, "ds", *value_cols, F.lead("ds").over(w).alias("_next"))
    nxt = F.col("_next")
    gap = F.when(nxt > F.date_add("ds", 1), F.sequence(F.date_add("ds", 1), F.date_sub(nxt, 1)))
    own = F.array(F.struct(F.col("ds").alias("d"), F.lit(True).alias("own")))
    filler = F.transform(F.coalesce(gap, F.array().cast("array<date>")),
                         lambda g: F.struct(g.alias("d"), F.lit(False).alias("own")))
    rows = with_next.select(*keys, *value_cols, F.explode(F.concat(own, filler)).alias("_e"))
    return rows.select(*keys, F.col("_e.d").alias("ds"),
                       *[F.when(F.col("_e.own"), F.col(c)).alias(c) for c in value_cols])


def daily_panel(ledger: DataFrame) -> DataFrame:
    """Gap-free daily series per entity: ``billing_entity, ds, y, charge_count``.

    Absent days are 0, not null, between each entity's own first and last day.
    Amounts are summed as exact decimals and rounded half to even to cents.
    """
    filled = fill_gaps(daily_sums(ledger).drop("n_charges"), [ENTITY], ["y_exact", "charge_count"])
    return filled.select(
        ENTITY, "ds",
        round_money(F.coalesce(F.col("y_exact"), F.lit(0).cast("decimal(28,2)"))).alias("y"),
        F.coalesce(F.col("charge_count"), F.lit(0)).cast("long").alias("charge_count"))


def excluded_entities(directory: DataFrame) -> DataFrame:
    return directory.where(F.col("excluded")).select(ENTITY)


def select_entities(panel: DataFrame, directory: DataFrame, only_entity: str | None = None) -> DataFrame:
    """Drop excluded entities (exact names); optionally keep one named entity only.

    Names absent from the directory are kept. The exclusion is an anti join, so
    a long directory costs a join rather than a driver-side list.
    """
    kept = panel.join(excluded_entities(directory), ENTITY, "left_anti")
    if only_entity is not None:
        kept = kept.where(F.col(ENTITY) == F.lit(only_entity))
    return kept


def add_total_series(panel: DataFrame, total_label: str = TOTAL_LABEL) -> DataFrame:
    """Append the total series: the daily sum over all members.

    The total spans the earliest to the latest day of any member and is 0 on
    days no member covers. A member already carrying the total's label is
    replaced by the total.
    """
    members = panel.where(F.col(ENTITY) != F.lit(total_label))
    sums = (members.groupBy("ds")
            .agg(F.sum(money("y")).alias("y_exact"), F.sum("charge_count").alias("charge_count")))
    bounds = sums.agg(F.min("ds").alias("_lo"), F.max("ds").alias("_hi"))
    days = bounds.select(F.explode(F.sequence("_lo", "_hi")).alias("ds"))
    total = (days.join(sums, "ds", "left")
             .select(F.lit(total_label).alias(ENTITY), "ds",
                     round_money(F.coalesce(F.col("y_exact"), F.lit(0).cast("decimal(28,2)"))).alias("y"),
                     F.coalesce(F.col("charge_count"), F.lit(0)).cast("long").alias("charge_count")))
    return members.unionByName(total.select(*members.columns))


def _by_entity() -> Window:
    return Window.partitionBy(ENTITY)


def trim_partial_start(panel: DataFrame, cutoff_day: int = 10) -> DataFrame:
    """Start a series on the 1st of the next month when it starts after ``cutoff_day``."""
    start = F.col("_start")
    keep = (F.dayofmonth(start) <= cutoff_day) | (F.col("ds") >= F.add_months(F.trunc(start, "MM"), 1))
    return panel.withColumn("_start", F.min("ds").over(_by_entity())).where(keep).drop("_start")


def trim_partial_end(panel: DataFrame, cutoff_day: int = 28) -> DataFrame:
    """End a series at the previous month end when it ends before ``cutoff_day``."""
    end = F.col("_end")
    keep = (F.dayofmonth(end) >= cutoff_day) | (F.col("ds") <= F.date_sub(F.trunc(end, "MM"), 1))
    return panel.withColumn("_end", F.max("ds").over(_by_entity())).where(keep).drop("_end")


def calendar_parts(panel: DataFrame) -> DataFrame:
    """Month, year, day, weekday name and number (Monday = 0), ``M-yyyy`` label, ISO week."""
    ds = F.col("ds")
    return panel.select(
        ENTITY, "ds",
        F.month(ds).alias("month"), F.year(ds).alias("year"), F.dayofmonth(ds).alias("day_of_month"),
        F.date_format(ds, "EEEE").alias("weekday_name"), F.weekday(ds).alias("weekday"),
        F.format_string("%d-%04d", F.month(ds), F.year(ds)).alias("month_year"),
        F.weekofyear(ds).alias("iso_week"))


def week_end(ds: str = "ds"):
    """The Sunday closing the Monday-to-Sunday week of ``ds``."""
    return F.date_add(F.col(ds), 6 - F.weekday(F.col(ds)))


def _resample(panel: DataFrame, label, name: str) -> DataFrame:
    return (panel.groupBy(ENTITY, label.alias(name))
            .agg(round_money(F.sum(money("y"))).alias("y"),
                 F.sum("charge_count").cast("long").alias("charge_count"),
                 F.count(F.lit(1)).cast("int").alias("n_days")))


def weekly_panel(panel: DataFrame) -> DataFrame:
    """Weekly sums labelled by the closing Sunday; partial weeks hold the days they have."""
    return _resample(panel, week_end(), "week_end")


def monthly_panel(panel: DataFrame) -> DataFrame:
    """Monthly sums labelled by the month's last day."""
    return _resample(panel, F.last_day("ds"), "month_end")


# DuckDB statements of the same results over the raw tables, used as oracles.

DAILY_PANEL_CTES = """
valid_charges AS (
  SELECT DISTINCT charge_id, billing_entity, CAST(posted_date AS DATE) AS ds,
         CAST(COALESCE(total_charge, 0) AS DECIMAL(18,2)) AS amount,
         COALESCE(charge_count, 0) AS charge_count
  FROM charge_ledger
  WHERE billing_entity IS NOT NULL AND posted_date IS NOT NULL),
daily_sums AS (
  SELECT billing_entity, ds, SUM(amount) AS y, SUM(charge_count) AS charge_count
  FROM valid_charges GROUP BY billing_entity, ds),
entity_days AS (
  SELECT billing_entity, CAST(UNNEST(generate_series(MIN(ds), MAX(ds), INTERVAL 1 DAY)) AS DATE) AS ds
  FROM daily_sums GROUP BY billing_entity),
daily_panel AS (
  SELECT e.billing_entity, e.ds, CAST(ROUND_EVEN(COALESCE(s.y, 0), 2) AS DOUBLE) AS y,
         CAST(COALESCE(s.charge_count, 0) AS BIGINT) AS charge_count
  FROM entity_days e LEFT JOIN daily_sums s USING (billing_entity, ds))"""

DAILY_PANEL_SQL = f"WITH {DAILY_PANEL_CTES}\nSELECT * FROM daily_panel"

SELECT_ENTITIES_CTES = DAILY_PANEL_CTES + """,
select_entities AS (
  SELECT p.* FROM daily_panel p
  WHERE NOT EXISTS (SELECT 1 FROM entity_directory d
                    WHERE d.billing_entity = p.billing_entity AND d.excluded))"""

SELECT_ENTITIES_SQL = f"WITH {SELECT_ENTITIES_CTES}\nSELECT * FROM select_entities"

PANEL_WITH_TOTAL_CTES = SELECT_ENTITIES_CTES + """,
total_sums AS (
  SELECT ds, SUM(CAST(y AS DECIMAL(18,2))) AS y, SUM(charge_count) AS charge_count
  FROM select_entities WHERE billing_entity <> 'All Entities' GROUP BY ds),
total_days AS (
  SELECT CAST(UNNEST(generate_series(MIN(ds), MAX(ds), INTERVAL 1 DAY)) AS DATE) AS ds FROM total_sums),
panel_with_total AS (
  SELECT * FROM select_entities WHERE billing_entity <> 'All Entities'
  UNION ALL
  SELECT 'All Entities', d.ds, CAST(ROUND_EVEN(COALESCE(t.y, 0), 2) AS DOUBLE),
         CAST(COALESCE(t.charge_count, 0) AS BIGINT)
  FROM total_days d LEFT JOIN total_sums t USING (ds))"""

PANEL_WITH_TOTAL_SQL = f"WITH {PANEL_WITH_TOTAL_CTES}\nSELECT * FROM panel_with_total"

TRIM_START_CTES = PANEL_WITH_TOTAL_CTES + """,
trim_partial_start AS (
  SELECT billing_entity, ds, y, charge_count FROM (
    SELECT *, MIN(ds) OVER (PARTITION BY billing_entity) AS s FROM panel_with_total)
  WHERE day(s) <= 10 OR ds >= date_trunc('month', s) + INTERVAL 1 MONTH)"""

TRIM_PARTIAL_START_SQL = f"WITH {TRIM_START_CTES}\nSELECT * FROM trim_partial_start"

TRIM_END_CTES = TRIM_START_CTES + """,
trim_partial_end AS (
  SELECT billing_entity, ds, y, charge_count FROM (
    SELECT *, MAX(ds) OVER (PARTITION BY billing_entity) AS e FROM trim_partial_start)
  WHERE day(e) >= 28 OR ds <= date_trunc('month', e) - INTERVAL 1 DAY)"""

TRIM_PARTIAL_END_SQL = f"WITH {TRIM_END_CTES}\nSELECT * FROM trim_partial_end"

CALENDAR_PARTS_SQL = f"""WITH {PANEL_WITH_TOTAL_CTES}
SELECT billing_entity, ds, CAST(month(ds) AS INT) AS month, CAST(year(ds) AS INT) AS year,
       CAST(day(ds) AS INT) AS day_of_month, dayname(ds) AS weekday_name,
       CAST(isodow(ds) - 1 AS INT) AS weekday,
       CAST(month(ds) AS VARCHAR) || '-' || CAST(year(ds) AS VARCHAR) AS month_year,
       CAST(weekofyear(ds) AS INT) AS iso_week
FROM panel_with_total"""

WEEKLY_PANEL_SQL = f"""WITH {PANEL_WITH_TOTAL_CTES}
SELECT billing_entity, CAST(ds + (7 - isodow(ds)) * INTERVAL 1 DAY AS DATE) AS week_end,
       CAST(ROUND_EVEN(SUM(CAST(y AS DECIMAL(18,2))), 2) AS DOUBLE) AS y,
       CAST(SUM(charge_count) AS BIGINT) AS charge_count, CAST(COUNT(*) AS INT) AS n_days
FROM panel_with_total GROUP BY 1, 2"""

MONTHLY_PANEL_SQL = f"""WITH {PANEL_WITH_TOTAL_CTES}
SELECT billing_entity, last_day(ds) AS month_end,
       CAST(ROUND_EVEN(SUM(CAST(y AS DECIMAL(18,2))), 2) AS DOUBLE) AS y,
       CAST(SUM(charge_count) AS BIGINT) AS charge_count, CAST(COUNT(*) AS INT) AS n_days
FROM panel_with_total GROUP BY 1, 2"""
