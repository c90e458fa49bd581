"""Exact quantiles without a group in one task.

Equal values are counted first, so a frequent value is one row. The counts are
sorted by range over many tasks; the totals of each range, a small table, tell
which ranges hold the wanted positions, and only those are looked into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgercast.session import cut_lineage


def exact_quantiles(rows: DataFrame, value: str, fractions: list[float], keys: list[str] | None = None) -> DataFrame:
    """The quantiles of ``value`` per group of ``keys`` (over all rows without any) as an array ``quantiles``.

    A quantile lies at position ``fraction * (n - 1)`` of the sorted values,
    counted from 0, interpolated linearly between its neighbours. Null values
    don't count; a group without any other has no row. Null keys are a group.
    """
    keys = keys or []
    spark = rows.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = rows.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_v")).agg(F.count("*").alias("_n"))
    # The range of a row must not change between its two uses, so the sorted rows are stored.
    counts = cut_lineage(counts.repartitionByRange(tasks, *keys, "_v").withColumn("_part", F.spark_partition_id()))

    group = [F.coalesce(F.to_json(F.struct(*keys)), F.lit("")).alias("_group")] if keys else [F.lit("").alias("_group")]
    counts = counts.select("*", *group)
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = (counts.groupBy("_group", "_part").agg(F.sum("_n").alias("_size"))
              .withColumn("_start", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
              .withColumn("_all", F.sum("_size").over(Window.partitionBy("_group"))))
    places = [(F.lit(float(f)) * (F.col("_all") - 1)) for f in fractions]
    ends = [end(p).cast("long") for p in places for end in (F.floor, F.ceil)]
    holds = lambda low, high: F.exists(F.array(*ends), lambda at: (at >= low) & (at < high))
    totals = totals.where(holds(F.col("_start"), F.col("_start") + F.col("_size")))

    upto = Window.partitionBy("_group", "_part").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    near = (counts.join(totals, ["_group", "_part"]).withColumn("_high", F.col("_start") + F.sum("_n").over(upto))
            .withColumn("_low", F.col("_high") - F.col("_n")).where(holds(F.col("_low"), F.col("_high"))))
    at = lambda end: F.max(F.when((end >= F.col("_low")) & (end < F.col("_high")), F.col("_v")))
    found = near.groupBy(*keys, "_all").agg(*[at(end).alias(f"_q{k}") for k, end in enumerate(ends)])

    def between(k: int):
        low, high, share = F.col(f"_q{2 * k}"), F.col(f"_q{2 * k + 1}"), places[k] - F.floor(places[k])
        return F.when(low == high, low).otherwise((1 - share) * low + share * high)

    return found.select(*keys, F.array(*[between(k) for k in range(len(fractions))]).alias("quantiles"))
