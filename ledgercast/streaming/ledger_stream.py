"""Incremental daily totals and entity profiles while ledger files keep arriving.

No row is ever late here: the stream keeps no watermark, so files may arrive
in any order, months after their posted day or dated far ahead. What was seen
lives in tables instead of operator state, and each micro-batch adds its own
part to them under its ``batch_id``:

* ``charges``: the charges that no **earlier** batch has stored. Only the
  posted months a batch touches are compared, and a re-delivered charge keeps
  its posted day, so it is found there;
* ``daily``: what those charges add to each entity and posted day;
* ``profile``: what they change in each entity's profile.

Totals and profiles are sums over the batches. A batch that is replayed after
a failure compares itself with earlier batches only and replaces exactly its
own part, so a restart neither loses nor double counts a charge. Every
``compact_every`` batches the parts so far are merged into one, which keeps
the number of files a reader opens bounded.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.functions.columns import money, round_money
from ledgercast.sources.tables import LEDGER_SCHEMA

ENTITY = "billing_entity"
FILES_PER_BATCH = 64
COMPACT_EVERY = 50

# The columns of each stored table; the last ones partition it within a batch.
SCHEMAS = {
    "charges": f"charge_id long, {ENTITY} string, ds date, amount decimal(18,2), charge_count long, month int",
    "daily": f"{ENTITY} string, ds date, amount decimal(28,2), charge_count long, n_charges long, month int",
    "profile": f"{ENTITY} string, first_day date, last_day date, active_days long, amount decimal(28,2), "
               "negative_days long",
}
PARTITIONS = {"charges": ["month"], "daily": ["month"], "profile": []}
# How the parts of the two summed tables merge: keys, then the aggregate of each value.
MERGES = {
    "daily": ([ENTITY, "ds", "month"], {"amount": F.sum, "charge_count": F.sum, "n_charges": F.sum}),
    "profile": ([ENTITY], {"first_day": F.min, "last_day": F.max, "active_days": F.sum, "amount": F.sum,
                           "negative_days": F.sum}),
}


def ledger_stream(spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The ledger at ``path`` (one Parquet file, a folder of part files or a glob) as a stream.

    A file stream takes a plain path for a folder. Written as a pattern that
    only this path matches, it may be a single file as well.
    """
    if not re.search(r"[*?\[{]", path):
        path = re.sub(r"(\w)(\W*)$", r"[\1]\2", path.rstrip("/"))
    return (spark.readStream.schema(LEDGER_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(path))


def valid_charges(ledger: DataFrame) -> DataFrame:
    """Each charge with an entity and a posted day once, in the shape of the ``charges`` table."""
    day = F.to_date("posted_date")
    return (ledger.where(F.col(ENTITY).isNotNull() & F.col("posted_date").isNotNull())
            .select("charge_id", ENTITY, day.alias("ds"),
                    money(F.coalesce(F.col("total_charge"), F.lit(0.0))).alias("amount"),
                    F.coalesce(F.col("charge_count"), F.lit(0)).cast("long").alias("charge_count"),
                    (F.year(day) * 100 + F.month(day)).cast("int").alias("month"))
            .dropDuplicates(["charge_id", "ds"]))


class LedgerTables:
    """The stored tables of one ledger stream under ``out_dir``."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark, self.out_dir = spark, out_dir

    def create(self) -> None:
        """Make every table exist, so that the first batch and an empty ledger read like any other."""
        for name, schema in SCHEMAS.items():
            for table, extra in ((name, "batch_id long"), (f"{name}_merged", "upto long")):
                if table != "charges_merged":
                    self._empty(f"{schema}, {extra}").write.mode("append").partitionBy(
                        extra.split()[0], *PARTITIONS[name]).parquet(f"{self.out_dir}/{table}")
        self._empty("upto long").write.mode("append").parquet(f"{self.out_dir}/merges")

    def _empty(self, schema: str) -> DataFrame:
        return self.spark.createDataFrame([], schema)

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.out_dir}/{table}")

    def batches(self, name: str) -> DataFrame:
        return self._read(name, f"{SCHEMAS[name]}, batch_id long")

    def write_batch(self, name: str, rows: DataFrame, batch_id: int) -> DataFrame:
        """Store the batch's part of a table, replacing what an earlier try of the same batch left."""
        self._write(name, rows, f"{self.out_dir}/{name}/batch_id={batch_id}")
        return self.batches(name).where(F.col("batch_id") == batch_id)

    def _write(self, name: str, rows: DataFrame, path: str) -> None:
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(*PARTITIONS[name]).parquet(path))

    def parts(self, name: str, before: int | None = None) -> DataFrame:
        """The unmerged rows of all batches (those before ``before``): the last merge and the parts after it."""
        done = self._read("merges", "upto long")
        batches = self.batches(name)
        if before is not None:
            done, batches = done.where(F.col("upto") < before), batches.where(F.col("batch_id") < before)
        upto = done.agg(F.max("upto")).first()[0]
        if upto is None:
            return batches.drop("batch_id")
        merged = self._read(f"{name}_merged", f"{SCHEMAS[name]}, upto long").where(F.col("upto") == upto)
        return batches.where(F.col("batch_id") > upto).drop("batch_id").unionByName(merged.drop("upto"))

    def merged(self, name: str, rows: DataFrame) -> DataFrame:
        keys, values = MERGES[name]
        return rows.groupBy(*keys).agg(*[how(c).cast(rows.schema[c].dataType).alias(c) for c, how in values.items()])

    def compact(self, batch_id: int) -> None:
        """Merge the parts of all batches up to ``batch_id``; readers use the merge once it is recorded."""
        for name in MERGES:
            self._write(name, self.merged(name, self.parts(name, before=batch_id + 1)),
                        f"{self.out_dir}/{name}_merged/upto={batch_id}")
        self.spark.range(batch_id, batch_id + 1).toDF("upto").write.mode("append").parquet(f"{self.out_dir}/merges")


def profile_changes(changes: DataFrame, earlier: DataFrame) -> DataFrame:
    """What a batch's daily changes add to the entity profiles, given the earlier totals of those days."""
    before = earlier.select(ENTITY, "ds", F.col("amount").alias("_was"))
    now = F.coalesce(F.col("_was"), F.lit(0)) + F.col("amount")
    turned = (now < 0).cast("long") - F.coalesce((F.col("_was") < 0).cast("long"), F.lit(0))
    return (changes.join(before, [ENTITY, "ds"], "left").groupBy(ENTITY)
            .agg(F.min("ds").alias("first_day"), F.max("ds").alias("last_day"),
                 F.count_if(F.col("_was").isNull()).alias("active_days"),
                 F.sum("amount").cast("decimal(28,2)").alias("amount"), F.sum(turned).alias("negative_days")))


def store_batch(tables: LedgerTables, with_profile: bool, compact_every: int):
    """The ``foreachBatch`` function: store the batch's new charges and what they change."""
    def within(rows: DataFrame, other: DataFrame) -> DataFrame:
        # The distinct months of a batch: bounded by the calendar, whatever the batch's size.
        return rows.join(F.broadcast(other.select("month").distinct()), "month", "left_semi")

    def write(batch: DataFrame, batch_id: int) -> None:
        charges = valid_charges(batch)
        seen = within(tables.batches("charges").where(F.col("batch_id") < batch_id), charges)
        new = charges.join(seen.select("month", "charge_id", "ds"), ["month", "charge_id", "ds"], "left_anti")
        new = tables.write_batch("charges", new, batch_id)
        changes = tables.write_batch("daily", (
            new.groupBy(ENTITY, "ds", "month")
            .agg(F.sum("amount").cast("decimal(28,2)").alias("amount"), F.sum("charge_count").alias("charge_count"),
                 F.count(F.lit(1)).alias("n_charges"))), batch_id)
        if with_profile:
            earlier = tables.merged("daily", within(tables.parts("daily", before=batch_id), changes))
            tables.write_batch("profile", profile_changes(changes, earlier), batch_id)
        if (batch_id + 1) % compact_every == 0:
            tables.compact(batch_id)
    return write


def run_ledger_stream(spark: SparkSession, path: str, out_dir: str, files_per_batch: int = FILES_PER_BATCH,
                      with_profile: bool = True, compact_every: int = COMPACT_EVERY) -> None:
    """Process every ledger file available at ``path`` and stop.

    Progress lives in ``out_dir/_checkpoint``; running again after a stop, or
    after more files arrived, resumes from there. ``with_profile`` has to stay
    the same over all runs into one ``out_dir``.
    """
    tables = LedgerTables(spark, out_dir)
    tables.create()
    query = (ledger_stream(spark, path, files_per_batch).writeStream
             .option("checkpointLocation", f"{out_dir}/_checkpoint")
             .foreachBatch(store_batch(tables, with_profile, compact_every))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_daily(spark: SparkSession, out_dir: str) -> DataFrame:
    tables = LedgerTables(spark, out_dir)
    return (tables.merged("daily", tables.parts("daily"))
            .select(ENTITY, "ds", round_money(F.col("amount")).alias("y"), "charge_count", "n_charges"))


def read_profile(spark: SparkSession, out_dir: str) -> DataFrame:
    tables = LedgerTables(spark, out_dir)
    return (tables.merged("profile", tables.parts("profile"))
            .select(ENTITY, "first_day", "last_day", "active_days", round_money(F.col("amount")).alias("total"),
                    "negative_days"))


STREAM_LEDGER_DAILY_SQL = """
WITH once AS (
  SELECT DISTINCT charge_id, billing_entity, CAST(posted_date AS DATE) AS ds,
         CAST(COALESCE(total_charge, 0) AS DECIMAL(18,2)) AS amount, COALESCE(charge_count, 0) AS charge_count
  FROM charge_ledger WHERE billing_entity IS NOT NULL AND posted_date IS NOT NULL)
SELECT billing_entity, ds, CAST(ROUND_EVEN(SUM(amount), 2) AS DOUBLE) AS y,
       CAST(SUM(charge_count) AS BIGINT) AS charge_count, COUNT(*) AS n_charges
FROM once GROUP BY billing_entity, ds"""

STREAM_ENTITY_PROFILE_SQL = f"""
WITH daily AS ({STREAM_LEDGER_DAILY_SQL})
SELECT billing_entity, MIN(ds) AS first_day, MAX(ds) AS last_day, COUNT(*) AS active_days,
       CAST(ROUND_EVEN(SUM(CAST(y AS DECIMAL(18,2))), 2) AS DOUBLE) AS total,
       COUNT(*) FILTER (WHERE y < 0) AS negative_days
FROM daily GROUP BY billing_entity"""
