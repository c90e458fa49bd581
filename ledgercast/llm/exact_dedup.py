"""Exact duplicates by a tree merge of sorted digest runs.

Every text is reduced to its SHA-256 digest and byte length. Each partition
sorts its digests into a run that holds one entry per distinct text: the
identifier to keep and the number of copies. Runs then meet in rounds. A
round fixes one more digit of the digest: ``fan_in`` neighbouring partitions
exchange the slices of their runs that share the digit and merge them in
sorted order, where equal digests lie side by side and the first identifier
wins. After the last round every digest has one entry, in the partition its
leading digits name.

No round gathers more than ``fan_in`` entries of one text in a partition, so a
text with any number of copies loads no task, and no round funnels all runs
into one place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.session import run_path, ship_package

FAN_IN = 16


ENTRY = "node long, digest binary, n_bytes int, keep_id long, copies long"
KEY = ["node", "digest", "n_bytes"]


def _merge_neighbours(batches):
    """One pass over a sorted run: neighbours with the same key become one entry, the first one's identifier stays."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        batch = pa.RecordBatch.from_arrays(batch.columns, names=batch.schema.names)
        if last is not None:
            batch = pa.concat_batches([last, batch])
        same = np.ones(batch.num_rows - 1, dtype=bool)
        for name in KEY:
            column = batch.column(name)
            same &= pc.equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        first = np.concatenate([[0], np.flatnonzero(~same) + 1])
        copies = pa.array(np.add.reduceat(batch.column("copies").to_numpy(), first))
        merged = batch.select([*KEY, "keep_id"]).take(pa.array(first)).append_column("copies", copies)
        # The last entry may go on in the next batch.
        yield merged.slice(0, merged.num_rows - 1)
        last = merged.slice(merged.num_rows - 1)
    if last is not None:
        yield last


def _merge(runs: DataFrame, keep: str) -> DataFrame:
    """Sort the entries of each partition and merge equal ones; a null identifier wins only among nulls."""
    best = F.desc_nulls_last("keep_id") if keep == "largest" else F.asc_nulls_last("keep_id")
    return runs.sortWithinPartitions(*KEY, best).mapInArrow(_merge_neighbours, ENTRY)


def merge_runs(digests: DataFrame, partitions: int, keep: str = "largest", fan_in: int = FAN_IN) -> DataFrame:
    """One entry per distinct text from rows of ``run``, ``digest``, ``n_bytes`` and ``doc_id``.

    ``run`` numbers the partition that a row was read in. Nodes are numbers of
    ``levels`` digits; round k replaces digit k of the node, until then that of
    the run, by digit k of the digest.
    """
    ship_package(digests.sparkSession)
    levels = 1
    while fan_in ** levels < partitions:
        levels += 1
    runs = _merge(digests.select((F.col("run") % fan_in ** levels).alias("node"), "digest", "n_bytes",
                                 F.col("doc_id").cast("long").alias("keep_id"), F.lit(1).cast("long").alias("copies")), keep)
    for level in range(levels):
        digit = F.conv(F.hex(F.substring("digest", level + 1, 1)), 16, 10).cast("long") % fan_in
        place = fan_in ** level
        old = F.floor(F.col("node") / place) % fan_in
        runs = (runs.withColumn("node", F.col("node") + (digit - old) * place)
                .select(*KEY, "keep_id", "copies").repartition(partitions, "node"))
        runs = _merge(runs, keep)
    return runs.select("digest", "n_bytes", "keep_id", "copies")


def exact_groups(docs: DataFrame, keep: str = "largest", path: str | None = None) -> DataFrame:
    """Group rows whose texts are identical, and mark the one to keep.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: ``doc_id``, ``keep_id`` (the group's largest or smallest
    doc_id), ``group_size``, ``kept`` and ``text_sha256`` (lowercase hex of the
    UTF-8 text). A null text equals an empty one. A null doc_id stays only in
    a group without any other id. Rows that repeat both id and text are one
    document delivered again: each counts in ``group_size``, and all are kept
    or dropped together.
    """
    spark = docs.sparkSession
    path = path or run_path(spark, "digests")
    text = F.coalesce(F.col("text"), F.lit(""))
    (docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest"), F.octet_length(text).alias("n_bytes"),
                 F.spark_partition_id().cast("long").alias("run")).write.parquet(path))
    digests = spark.read.parquet(path)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = merge_runs(digests, partitions, keep)
    return (digests.join(groups, ["digest", "n_bytes"])
            .select("doc_id", "keep_id", F.col("copies").alias("group_size"),
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def drop_copies(docs: DataFrame, keep: str = "largest", path: str | None = None) -> DataFrame:
    """The documents with one row left of every text, in their own columns.

    Of rows that repeat both id and text, one is left.
    """
    spark = docs.sparkSession
    path = path or run_path(spark, "exact-copies")
    groups = exact_groups(docs, keep, f"{path}/digests").where("kept")
    groups.groupBy("doc_id", "text_sha256").agg(F.count("*").alias("rows")).write.parquet(f"{path}/kept")
    kept = spark.read.parquet(f"{path}/kept")
    digest = F.sha2(F.coalesce(docs["text"], F.lit("")), 256)
    left = docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]) & (digest == kept["text_sha256"]), "left_semi")
    if kept.where("rows > 1").take(1):
        left = left.dropDuplicates(["doc_id", "text"])
    return left


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of identical texts among all documents; the largest doc_id of each stays."""
    return exact_groups(spark.read.parquet(f"{tables}/documents.parquet"))


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
