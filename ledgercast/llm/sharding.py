"""Reproducible shuffle into shards by a Feistel permutation of row numbers.

Rows are numbered from 0 in the order of their ids. A keyed permutation of
those numbers gives each row its place in the shuffled order, and from the place
alone follow shard (place modulo shards) and slot (place divided by shards).
So shard sizes differ by one row at most, nobody keeps a table of places, and
anyone who knows a row number, the row count and the seed can compute where the
row went.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.session import run_path

ROUNDS = 6
LONG_WALK = 16


def feistel(number: Column, width: int, height: int, seed: int) -> Column:
    """Permute the numbers below ``width * height``: two halves take turns in shifting each other by a keyed hash."""
    state = F.struct((number % width).alias("a"), F.floor(number / width).cast("long").alias("b"))
    for turn in range(ROUNDS // 2):
        shift = lambda half, key: F.xxhash64(half, F.lit(f"{seed}/{turn}/{key}"))
        state = F.transform(F.array(state), lambda s: F.struct(
            F.pmod(s.a + F.pmod(shift(s.b, "a"), F.lit(width)), F.lit(width)).alias("a"), s.b.alias("b")))[0]
        state = F.transform(F.array(state), lambda s: F.struct(
            s.a.alias("a"), F.pmod(s.b + F.pmod(shift(s.a, "b"), F.lit(height)), F.lit(height)).alias("b")))[0]
    return F.transform(F.array(state), lambda s: s.b * width + s.a)[0]


def permuted(number: Column, count: int, seed: int = 0) -> Column:
    """Place of each row number below ``count`` in a keyed shuffle of all of them.

    The permuted rectangle is at most ``2 * sqrt(count) + 1`` numbers larger
    than ``count``. A number that lands there is permuted again until it
    falls below ``count`` (cycle walking), which keeps the mapping one to one.
    A walk can't be longer than there are such numbers; beyond 16 steps its
    probability is under 1e-18 for 1,000 rows or more, and the row would raise
    an error instead of taking a wrong place.
    """
    width = max(1, math.isqrt(count - 1) + 1 if count else 1)
    height = max(1, -(-count // width))
    spare = width * height - count
    place = feistel(number, width, height, seed)
    if spare:
        steps = spare if count < 1000 else LONG_WALK
        place = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), place,
                            lambda at, _: F.when(at < count, at).otherwise(feistel(at, width, height, seed)))
        place = F.transform(F.array(place), lambda at: F.when(at < count, at).otherwise(
            F.raise_error(F.lit("walk too long")).cast("long")))[0]
    return place


def numbered(rows: DataFrame, order: list[str], path: str) -> tuple[DataFrame, int]:
    """Number rows from 0 in the given order, in parallel; also returns their count.

    Range-partitioned rows are written in order, so a row's number is its
    position in its partition plus the rows of earlier partitions. The table of
    partition sizes, which is joined by broadcast, has one row per partition.
    """
    spark = rows.sparkSession
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("_position", F.monotonically_increasing_id()).write.parquet(path))
    stored = spark.read.parquet(path).withColumn("_partition", F.shiftright("_position", 33))
    sizes = sorted((r["_partition"], r["count"]) for r in stored.groupBy("_partition").count().collect())
    offsets, total = [], 0
    for part, size in sizes:
        offsets.append((part, total))
        total += size
    table = spark.createDataFrame(offsets, "_partition long, _offset long")
    number = F.col("_offset") + F.col("_position").bitwiseAND(F.lit((1 << 33) - 1))
    return (stored.join(F.broadcast(table), "_partition").withColumn("row_number", number)
            .drop("_partition", "_position", "_offset")), total


def shard(docs: DataFrame, shards: int, seed: int = 0, path: str | None = None) -> DataFrame:
    """Deal documents out to ``shards`` shards of equal row counts (at most one apart), in shuffled order.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1; null
    texts have none), ``text_crc32``, ``law`` (``rows``), ``shard``, ``slot``
    (from 0 without gaps in each shard) and ``grown_shard`` (null: with another
    shard count this law deals anew). Equal ids are ordered by checksum and
    size; rows equal in all three are interchangeable.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    slim = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    rows, count = numbered(slim, ["doc_id", "text_crc32", "size"], path or run_path(docs.sparkSession, "numbered"))
    return (rows.withColumn("_place", permuted(F.col("row_number"), count, seed))
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"),
                    (F.col("_place") % shards).cast("int").alias("shard"),
                    F.floor(F.col("_place") / shards).cast("long").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard")))


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in eight shards."""
    return shard(spark.read.parquet(f"{tables}/documents.parquet"), shards=8)
