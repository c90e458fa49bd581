"""Boilerplate lines of web pages, by how many of a site's pages carry them.

Menus, banners and footers repeat across a site, while its content doesn't. A
line is boilerplate if the share of the host's pages that contain it exceeds a
ratio. The number of such lines per host is bounded by the average number of
lines a page has, divided by the ratio, however many pages the host has; so each
host's set of them is small enough to travel to its pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.session import run_path

BLOCK_TAGS = ("address|article|aside|blockquote|body|br|dd|div|dl|dt|fieldset|figcaption|figure|footer|form|h[1-6]|head"
              "|header|hr|html|li|main|nav|ol|p|pre|section|table|tbody|td|tfoot|th|thead|title|tr|ul")
ENTITIES = {"&nbsp;": " ", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&amp;": "&"}


def page_lines(html: Column) -> Column:
    """Visible lines of a page: text between block-level tags, trimmed, without empty ones."""
    text = F.regexp_replace(F.coalesce(html, F.lit("")), r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " ")
    text = F.regexp_replace(text, rf"(?i)</?({BLOCK_TAGS})\b[^>]*>", "\n")
    text = F.regexp_replace(text, r"<[^>]*>", "")
    for entity, char in ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(char))
    text = F.regexp_replace(text, r"[ \t\x0B\f]+", " ")
    return F.array_remove(F.transform(F.split(text, r"[\r\n]+"), lambda line: F.trim(line)), "")


def drop_site_lines(pages: DataFrame, ratio: float = 0.3, least_pages: int = 3, path: str | None = None,
                    parts: int = 1000) -> DataFrame:
    """Drop the lines that over ``ratio`` of a host's pages contain.

    Needs ``page_id``, ``url`` and ``html``; other columns are ignored. Returns
    one row per input row: ``page_id``, ``host``, ``n_lines``, ``n_dropped`` and
    ``text`` (the lines left, in order). A line repeated in one page counts
    once for it. A line on fewer than ``least_pages`` pages always stays, so
    hosts with few pages lose nothing. Pages without a readable host form no
    site and lose nothing; null pages have no lines. Repeated rows count and are
    returned each; an empty table gives no rows. Lines are compared by a 64-bit
    hash.

    A host's pages are split so that no part has more than one in ``parts`` of all
    pages. Fewer than ``parts`` hosts are larger than that, so their list is small
    enough to broadcast.
    """
    spark = pages.sparkSession
    path = path or run_path(spark, "page-lines")
    (pages.select("page_id", F.lower(F.try_parse_url("url", F.lit("HOST"))).alias("host"), page_lines(F.col("html")).alias("lines"),
                  F.monotonically_increasing_id().alias("row"))
     .write.parquet(path))
    read = spark.read.parquet(path)
    most = max(read.count() // parts, 1)
    sited = read.where("host is not null")
    found = sited.select("host", F.explode(F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line)))).alias("line"))
    sizes = sited.groupBy("host").agg(F.count("*").alias("pages"))
    split = F.ceil(F.col("pages") / most)
    common = (found.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") >= least_pages)
              .join(sizes, "host").where(F.col("n") > ratio * F.col("pages"))
              .groupBy("host").agg(F.collect_set("line").alias("common"), F.first(split).alias("split"))
              .select("host", "common", F.explode(F.sequence(F.lit(0).cast("long"), F.col("split") - 1)).alias("part")))
    large = sizes.where(F.col("pages") > most).select("host", split.alias("split"))
    # Pages without a host match nothing; their row numbers keep them from meeting in one task.
    part = F.when(F.col("host").isNull(), F.col("row")).otherwise(F.col("row") % F.coalesce("split", F.lit(1)))
    left = F.when(F.col("common").isNull(), F.col("lines")).otherwise(F.transform(
        F.filter(F.transform("lines", lambda line: F.struct(
            line.alias("line"), F.array_contains("common", F.xxhash64(line)).alias("drop"))), lambda x: ~x["drop"]),
        lambda x: x["line"]))
    return (read.join(F.broadcast(large), "host", "left").withColumn("part", part)
            .join(common, ["host", "part"], "left").withColumn("left", left)
            .select("page_id", "host", F.size("lines").alias("n_lines"), (F.size("lines") - F.size("left")).alias("n_dropped"),
                    F.array_join("left", "\n").alias("text")))


def clean_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Text of all web pages without their sites' repeated lines."""
    return drop_site_lines(spark.read.parquet(f"{tables}/pages.parquet"))
