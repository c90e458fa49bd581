"""Find the phrases of a test set in training documents with a positional inverted index.

The index has one row per word of every document: the word's hash, the document
and the position. Each task sorts the words of its own documents, so building
the index moves no text between machines, and a frequent word is spread over all
files. A search looks only for the rarest words of each phrase. Subtracting a
word's place in the phrase from its positions gives the places where the phrase
would begin; where the lists of its rarest words agree, the document's text
confirms the phrase word for word.

All of this is DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from ledgercast.session import run_path

#: What separates words, once A to Z became a to z: words are letters, digits and anything outside ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
RAREST = 2
SEGMENTS = 2

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The text's words with A to Z in lower case; a null text has none."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.length(text)
    folded = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(folded, BETWEEN_WORDS), "")


def document_key() -> Column:
    """Tells documents apart, also rows that repeat an id with another text."""
    return F.xxhash64("doc_id", "text")


def build_index(docs: DataFrame, path: str, segments: int = SEGMENTS) -> DataFrame:
    """Write the index of all words of ``docs`` to ``path``: rows of ``term``, ``document`` and ``position``.

    Documents without words have no rows. ``segments`` deals the documents of
    each input split over so many tasks, since a task sorts all its words;
    more segments take less memory and give smaller files.
    """
    keyed = docs.select("text", document_key().alias("document"))
    parts = [keyed.where(F.pmod(F.col("document"), F.lit(segments)) == k) for k in range(segments)]
    # The key is computed before the words are laid out, once per document.
    places = reduce(DataFrame.unionAll, parts).select("document", words(F.col("text")).alias("words")).select(
        "document", F.posexplode("words").alias("position", "word"))
    (places.select(F.xxhash64("word").alias("term"), "document", "position")
     .sortWithinPartitions("term").write.parquet(path))
    return docs.sparkSession.read.parquet(path)


def phrases(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The phrases to look for: ``item_id``, ``start``, and ``size`` words each.

    Every ``window`` consecutive words of an item are a phrase; an item with
    fewer words, but not none, is one phrase. ``words`` are the item's words.
    """
    items = items.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    return items.select("item_id", "words", F.least(F.size("words"), F.lit(window)).alias("size"),
                        F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)))).alias("start"))


def _phrase_terms(found: DataFrame) -> DataFrame:
    """One row per word of a phrase: ``place`` in its item and ``term``."""
    places = F.explode(F.sequence(F.col("start"), F.col("start") + F.col("size") - 1))
    return (found.select("item_id", "start", "words", places.alias("place"))
            .select("item_id", "start", "place", F.xxhash64(F.element_at("words", F.col("place") + 1)).alias("term")))


def rarest_terms(index: DataFrame, terms: DataFrame, count: int) -> DataFrame:
    """The ``count`` rarest places of each phrase; phrases with a word that is nowhere in the index are left out."""
    wanted = terms.select("term").distinct()
    uses = index.join(wanted, "term", "left_semi").groupBy("term").agg(F.count("*").alias("uses"))
    phrase = Window.partitionBy("item_id", "start")
    return (terms.join(uses, "term", "left").withColumn("known", F.min(F.coalesce("uses", F.lit(0))).over(phrase)).where("known > 0")
            .withColumn("rank", F.row_number().over(phrase.orderBy("uses", "place"))).where(F.col("rank") <= count)
            .select("item_id", "start", "place", "term", "rank"))


def exact_matches(docs: DataFrame, index: DataFrame, items: DataFrame, path: str, window: int = WINDOW, rarest: int = RAREST) -> DataFrame:
    """Every place where a phrase of an item stands in a document.

    Returns ``document``, ``doc_id``, ``item_id``, ``start`` (of the phrase in the
    item), ``position`` (in the document) and ``size``, the positions counted in
    words from 0. Work tables go to ``path``.
    """
    spark = docs.sparkSession

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    sought = store(phrases(items, window), "phrases")
    terms = store(_phrase_terms(sought), "terms")
    rare = store(rarest_terms(index, terms, rarest), "rarest")
    needs = rare.groupBy("item_id", "start").agg(F.collect_list("place").alias("places"))
    needs = needs.join(sought.select("item_id", "start", "size"), ["item_id", "start"]).groupBy("item_id").agg(
        F.collect_list(F.struct("start", "size", "places")).alias("needs"))

    # Offset-adjusted lists: rows agree in "offset" where the item's words stand in the same distances.
    # All phrases of an item have the same size, so each needs the same number of places.
    least = rare.groupBy("item_id").agg(F.max("rank").alias("least"))
    places = store(rare.select("item_id", "place", "term").distinct().join(least, "item_id"), "places")
    hits = (index.join(places, "term")
            .groupBy("document", "item_id", "least", (F.col("position") - F.col("place")).alias("offset"))
            .agg(F.collect_set("place").alias("found")).where(F.size("found") >= F.col("least")))
    complete = F.filter("needs", lambda need: F.size(F.array_except(need["places"], F.col("found"))) == 0)
    likely = store(hits.join(needs, "item_id").withColumn("likely", complete).where(F.size("likely") > 0)
                   .select("document", "item_id", "offset", "likely"), "likely")

    item_words = sought.groupBy("item_id").agg(F.first("words").alias("item_words"))
    claims = store(likely.join(item_words, "item_id").groupBy("document").agg(
        F.collect_list(F.struct("item_id", "offset", "likely", "item_words")).alias("claims")), "claims")
    # Only texts with a claim are moved: the list of their keys is all that meets the other texts.
    claimed = store(claims.select("document"), "claimed")
    texts = docs.select(document_key().alias("document"), "doc_id", "text").join(claimed, "document", "left_semi")
    read = texts.join(claims, "document").select("document", "doc_id", words(F.col("text")).alias("own"), F.explode("claims").alias("claim"))

    def stands(phrase: Column) -> Column:
        at = F.col("claim.offset") + phrase["start"]
        return (at >= 0) & (F.slice("own", F.greatest(at, F.lit(0)) + 1, phrase["size"])
                            == F.slice("claim.item_words", phrase["start"] + 1, phrase["size"]))

    return (read.select("document", "doc_id", "claim.item_id", "claim.offset", F.explode(F.filter("claim.likely", stands)).alias("phrase"))
            .select("document", "doc_id", "item_id", "phrase.start", (F.col("offset") + F.col("phrase.start")).alias("position"), "phrase.size"))


def near_matches(index: DataFrame, items: DataFrame, distance: int, window: int = WINDOW) -> DataFrame:
    """Phrases whose words all stand near each other in a document, in any order.

    A match is a use of the phrase's rarest word with every other word of the
    phrase at most ``distance`` words before or after it. Returns ``document``,
    ``item_id``, ``start`` and ``position`` (of the rarest word). Only words
    within reach of a rarest one meet in the join, by stretches of ``distance``
    words of a document.
    """
    terms = _phrase_terms(phrases(items, window))
    rare = rarest_terms(index, terms, 1).select("item_id", "start", "term")
    distinct = terms.select("item_id", "start", "term").distinct()
    needed = distinct.groupBy("item_id", "start").agg(F.count("*").alias("needed"))
    stretch = F.floor(F.col("position") / distance)
    anchors = (index.join(rare, "term").join(needed, ["item_id", "start"])
               .select("document", "item_id", "start", F.col("position").alias("at"), "needed",
                       F.explode(F.array(stretch - 1, stretch, stretch + 1)).alias("stretch")))
    around = index.join(distinct.select("term").distinct(), "term", "left_semi").withColumn("stretch", stretch)
    return (anchors.join(distinct, ["item_id", "start"]).join(around, ["document", "stretch", "term"])
            .where(F.abs(F.col("position") - F.col("at")) <= distance)
            .groupBy("document", "item_id", "start", F.col("at").alias("position"), "needed").agg(F.count_distinct("term").alias("met"))
            .where("met = needed").select("document", "item_id", "start", "position"))


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, path: str | None = None) -> DataFrame:
    """How much of each document repeats phrases of the test items.

    Needs ``doc_id`` and ``text`` of the documents and ``item_id`` and ``text`` of
    the items; other columns are ignored. Returns one row per document:
    ``doc_id``, ``n_words``, ``n_hit`` (words inside any phrase), ``n_items``
    (items with a phrase in it), ``items_sha256`` (lowercase hex of their ids,
    sorted as text and joined by commas) and ``contaminated``. Null and empty
    texts have no words and match nothing. Rows that repeat an id are judged by
    their own texts. Items that repeat an id count once in ``n_items``.
    """
    path = path or run_path(docs.sparkSession, "phrases")
    docs = docs.select("doc_id", "text")
    # Rows that repeat an item id are items of their own until the ids are counted.
    numbered = items.select(F.struct("item_id", F.xxhash64("text").alias("text_key")).alias("item_id"), "text").distinct()
    index = build_index(docs, f"{path}/index")
    found = exact_matches(docs, index, numbered, path, window)
    found.select("document", "item_id.item_id", "position", "size").distinct().write.parquet(f"{path}/matches")
    found = docs.sparkSession.read.parquet(f"{path}/matches")

    places = F.explode(F.sequence(F.col("position"), F.col("position") + F.col("size") - 1)).alias("place")
    hit = found.select("document", places).distinct().groupBy("document").agg(F.count("*").alias("hit"))
    ids = F.array_sort(F.collect_set(F.col("item_id").cast("string")))
    named = found.groupBy("document").agg(ids.alias("ids")).join(hit, "document")
    ids = F.coalesce("ids", F.array().cast("array<string>"))
    sizes = index.groupBy("document").agg(F.max("position").alias("last"))
    counted = docs.select("doc_id", document_key().alias("document")).join(sizes, "document", "left").join(named, "document", "left")
    return counted.select(
        "doc_id", F.coalesce(F.col("last") + 1, F.lit(0)).cast("long").alias("n_words"), F.coalesce("hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"), F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        F.coalesce(F.col("hit") > 0, F.lit(False)).alias("contaminated"))


def find_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Phrases of the benchmark items in all documents."""
    return contamination(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
