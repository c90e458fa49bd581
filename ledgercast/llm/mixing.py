"""Mix sources to target weights by weighted random order.

Each document draws the key ``u ** (1 / quality)`` with ``u`` uniform in (0, 1);
in falling order of the keys, a document's chance to come early is in proportion
to its quality (weighted sampling without replacement). A source that is to give
more words than it has gives all its documents as often as they fit whole, and
the rest comes from the front of its order, up to the word budget.

Running totals don't need a source in one task: keys are cut into ranges of about
equally many documents, whose sums are added up first, and each range is ordered
on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgercast.session import run_path

MOST_EPOCHS = 3
RANGE_ROWS = 20_000


def text_quality(text: Column) -> Column:
    """Sampling weight between 0.1 and 1: the share of characters that are no digits, capitals or symbols."""
    odd = "0123456789#*$%&|<>!ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    share = F.try_divide(F.length(F.translate(text, odd, "")), F.length(text))
    return F.greatest(F.coalesce(share, F.lit(0.1)), F.lit(0.1))


def source_targets(sizes: DataFrame, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Words that each source is to give, from rows of ``source`` and ``source_size``.

    Sources in code point order, null last, weigh 1, 2, 3, 1, 2, 3 and so on and
    share the size of all. No target exceeds ``most_epochs`` times its source;
    what that frees is shared again by weight. So each target is the smaller of
    its cap and its weight times one level for all. With the sources in order of
    cap per weight, that level is the largest of those found by capping the
    first none, one, two, ... of them.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    cap = F.lit(most_epochs) * F.col("source_size")
    table = sizes.withColumn("weight", (rank - 1) % 3 + 1).withColumn("cap", cap)
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum("weight").over(after)
    return (table.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def in_ranges(rows: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Number the rows' ranges in falling order of ``key``, with about ``range_rows`` rows in each.

    A key of weight w is at most k with probability ``k ** w``. The mean of that
    over all rows' weights, taken in narrow classes, rises with the key and is
    spread evenly, however the weights are.
    """
    classes = sorted((r["weight"], r["n"]) for r in rows.where("weight is not null").groupBy(F.round(F.log2("weight") * 8).alias("class"))
                     .agg(F.avg("weight").alias("weight"), F.count("*").alias("n")).collect())
    total = sum(n for _, n in classes)
    ranges = max(1, -(-total // range_rows))
    place = sum((F.lit(n / total) * F.pow("key", F.lit(weight)) for weight, n in classes), F.lit(0.0))
    return rows.withColumn("range", F.greatest(F.least(F.floor((1 - place) * ranges), F.lit(ranges - 1)), F.lit(0)).cast("int"))


def mix(docs: DataFrame, quality: Column | None = None, seed: int = 0, path: str | None = None, carry: Column | None = None) -> DataFrame:
    """How often, and with how many words, each document enters the mix.

    Needs ``doc_id``, ``text`` and ``source``; other columns are ignored.
    ``quality`` is a positive weight per row (default: ``text_quality``).
    Returns one row per input row: ``doc_id``, ``size`` (words; null texts: 0),
    ``source_size``, ``target`` (of its source), ``taken`` (words taken,
    repeats counted), ``source``, ``copies`` and, if given, ``carry``, any expression
    over the row, as the column ``row``. The last document of a budget
    is taken if that brings the source nearer to its target. Keys derive from
    seed, id and text, so reruns agree; rows equal in both are interchangeable.
    """
    spark = docs.sparkSession
    path = path or run_path(spark, "mix")
    text = F.coalesce(F.col("text"), F.lit(""))
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", text), 12) + 0.5) / float(1 << 52)
    weight = (text_quality(text) if quality is None else quality).cast("double")
    (docs.select("doc_id", "source", weight.alias("weight"), *([] if carry is None else [carry.alias("row")]), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("size"),
                 F.pow(u, 1 / weight).alias("key")).write.parquet(path))
    rows = in_ranges(spark.read.parquet(path))

    # One key without nulls for the window and the join after it, so that the rows move once for both.
    rows = rows.withColumn("of", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))

    sums = rows.groupBy("of", "source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(sums.groupBy("source").agg(F.sum("range_size").alias("source_size")))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumn("start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    starts = (starts.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
              .select("of", "range", "start", "source_size", "target"))

    inside = Window.partitionBy("of", "range").orderBy(F.desc("key"), "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    ordered = rows.withColumn("upto", F.sum("size").over(inside))
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("long")
    budget = F.col("target") - epochs * F.col("source_size")
    chosen = (F.col("start") + F.col("upto") - F.col("size") / 2 <= budget) & (budget > 0)
    return (ordered.join(starts, ["of", "range"])
            .withColumn("copies", epochs + chosen.cast("long"))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies", *([] if carry is None else ["row"])))


def mixed(docs: DataFrame) -> DataFrame:
    """The documents of the mix in their own columns, each as often as it was taken.

    Every row is taken for itself, so of rows that repeat an id or a text each
    comes out as often as :func:`mix` says. Null and empty texts have no words:
    they take nothing from a budget and come with the documents around them.
    """
    chosen = mix(docs, carry=F.struct(*[docs[c] for c in docs.columns])).where("copies > 0")
    return chosen.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def mix_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents mixed to the default source weights."""
    return mix(spark.read.parquet(f"{tables}/documents.parquet"))
