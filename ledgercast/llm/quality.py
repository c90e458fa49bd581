"""Quality rules with thresholds that follow the data.

Each document gets a few ratios that are high in junk: symbols, capitals,
repeated lines and repeated phrases. What is normal differs by language and
source, so limits aren't fixed: quantile sketches per language and source give
the middle half of each ratio, and a document fails that lies far above it.
Sketches merge, so a source with few documents takes the limits of its
language, and a rare language those of all documents, without another pass over
the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.session import run_path

WHITE = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Ratio, and the least width of its normal range: differences below it are noise in any group.
RATIOS = {"symbol_ratio": 0.01, "capital_ratio": 0.02, "dup_line_ratio": 0.1, "repeat_ratio": 0.05}
REACH = 6.0
LEAST_ROWS = 200


def _rest(values: Column, start: int) -> Column:
    """The array from the 1-based position ``start`` on."""
    return F.slice(values, F.lit(start), F.greatest(F.size(values) - (start - 1), F.lit(0)))


def text_measures(docs: DataFrame) -> DataFrame:
    """Add word, symbol, capital, repeated-line and repeated-phrase counts of each whole text.

    ``n_repeat_words`` counts the words inside three-word windows that occur
    twice or more in the text. Windows are compared by a 64-bit hash of their
    words' hashes. Each step is one pass or one sort over the text's own words.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    step = docs.withColumns({
        "_words": F.transform(F.array_remove(F.split(text, f"{WHITE}+"), ""), lambda w: F.xxhash64(w)),
        "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        "word_chars": F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_capitals": (F.length(text) - F.length(F.translate(text, CAPITALS, ""))).cast("long"),
    })
    step = step.withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.transform(
            F.slice(F.arrays_zip(F.col("_words").alias("a"), _rest(F.col("_words"), 2).alias("b"),
                                 _rest(F.col("_words"), 3).alias("c")),
                    F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))),
            lambda w: F.xxhash64(w["a"], w["b"], w["c"])),
    })
    step = step.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    step = step.withColumn("_twins", F.zip_with("_sorted", _rest(F.col("_sorted"), 2), lambda a, b: F.when(
        a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>"))))
    step = step.withColumn("_starts", F.array_sort(F.array_distinct(F.flatten("_twins"))))
    gaps = F.zip_with("_starts", _rest(F.col("_starts"), 2), lambda a, b: F.coalesce(F.least(b - a, F.lit(3)), F.lit(3)))
    covered = F.aggregate(gaps, F.lit(0).cast("long"), lambda n, gap: n + gap)
    return step.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop(
        "_words", "_lines", "_windows", "_sorted", "_twins", "_starts")


def limits(measured: DataFrame) -> DataFrame:
    """Upper limit of every ratio per ``lang`` and ``source``, from merged quantile sketches.

    The limit is the upper quartile plus ``REACH`` times the distance between
    the quartiles. One row per language and source; null is a group of its own.
    """
    own = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(c).alias(c) for c in RATIOS])
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(c).alias(c) for c in RATIOS]]
    by_lang, overall = own.groupBy("lang").agg(*merged), own.agg(*merged)
    found = (own.alias("s").join(by_lang.alias("l"), F.col("s.lang").eqNullSafe(F.col("l.lang")))
             .crossJoin(overall.alias("a")))

    def limit(name: str, least: float) -> Column:
        sketch = (F.when(F.col("s.n") >= LEAST_ROWS, F.col(f"s.{name}"))
                  .when(F.col("l.n") >= LEAST_ROWS, F.col(f"l.{name}")).otherwise(F.col(f"a.{name}")))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return (high + REACH * F.greatest(high - low, F.lit(least))).alias(f"{name}_limit")

    return found.select("s.lang", "s.source", *[limit(c, least) for c, least in RATIOS.items()])


def judge(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Measure every document and decide which to keep.

    Needs ``doc_id``, ``text``, ``lang`` and ``source``; other columns are
    ignored. Returns one row per input row: the counts of ``text_measures``,
    ``base_failed`` (under 50 words, or over half of them in repeated phrases)
    and ``kept`` (passes that and every adaptive limit), with each ratio and its
    limit. Null or empty texts have no words and fail. Documents that fail the
    base rule don't take part in the sketches, unless a group has no others.
    """
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    path = path or run_path(docs.sparkSession, "measures")
    (text_measures(docs.select("doc_id", "lang", "source", "text")).select(
        "doc_id", "lang", "source", *measures,
        share("n_symbols", "word_chars").alias("symbol_ratio"), share("n_capitals", "word_chars").alias("capital_ratio"),
        share("n_dup_lines", "n_lines").alias("dup_line_ratio"), share("n_repeat_words", "n_words").alias("repeat_ratio"),
        ((F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).alias("base_failed"))
     .write.parquet(path))
    measured = docs.sparkSession.read.parquet(path)
    bounds = limits(measured.where("not base_failed"))
    passes = F.lit(True)
    for name in RATIOS:
        passes = passes & F.coalesce(F.col(name) <= F.col(f"{name}_limit"), F.lit(True))
    return (measured.alias("m").join(bounds.alias("b"), F.col("m.lang").eqNullSafe(F.col("b.lang"))
                                     & F.col("m.source").eqNullSafe(F.col("b.source")), "left")
            .select("doc_id", *measures, "base_failed", (~F.col("base_failed") & passes).alias("kept"),
                    *RATIOS, *[f"{c}_limit" for c in RATIOS]))


def judge_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Quality verdicts on all documents."""
    return judge(spark.read.parquet(f"{tables}/documents.parquet"))
