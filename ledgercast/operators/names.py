"""Match misspelt entity names in the ledger to the directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.functions.columns import money, round_money

ENTITY = "billing_entity"


def plain_name(name: str | Column) -> Column:
    """The name without spaces at its ends and in lower case; accents and inner spaces stay."""
    return F.lower(F.trim(name))


def name_matches(ledger: DataFrame, directory: DataFrame) -> DataFrame:
    """Ledger names that the directory doesn't hold in that spelling, with the directory names they match.

    Returns ``billing_entity``, ``matched_entity`` (the directory's spelling if
    exactly one name matches, else null), ``n_matches``, and the number and
    total of the name's charges, each charge once.
    """
    stray = ledger.where(F.col(ENTITY).isNotNull()).join(directory.select(ENTITY), ENTITY, "left_anti")
    charges = stray.select(ENTITY, "charge_id", money(F.coalesce("total_charge", F.lit(0.0))).alias("amount")).distinct()
    names = charges.groupBy(ENTITY).agg(F.count("*").alias("n_charges"), F.sum("amount").alias("amount"))
    known = (directory.where(F.col(ENTITY).isNotNull()).select(F.col(ENTITY).alias("known")).distinct()
             .groupBy(plain_name("known").alias("plain")).agg(F.count("*").alias("n"), F.min("known").alias("known")))
    return (names.withColumn("plain", plain_name(ENTITY)).join(known, "plain", "left")
            .select(ENTITY, F.when(F.col("n") == 1, F.col("known")).alias("matched_entity"),
                    F.coalesce("n", F.lit(0)).cast("int").alias("n_matches"), "n_charges",
                    round_money(F.col("amount")).alias("total")))


def corrected_ledger(ledger: DataFrame, matches: DataFrame) -> DataFrame:
    """Every ledger row, with names that match exactly one directory name replaced by it."""
    new = matches.where("matched_entity is not null").select(F.col(ENTITY).alias("_written"), F.col("matched_entity").alias("_meant"))
    joined = ledger.join(new, F.col(ENTITY) == F.col("_written"), "left")
    return joined.select(*[F.coalesce("_meant", ENTITY).alias(c) if c == ENTITY else ledger[c] for c in ledger.columns])


RESOLVE_ENTITY_NAMES_SQL = """
WITH stray AS (
  SELECT billing_entity, COUNT(*) AS n_charges, SUM(amount) AS total FROM (
    SELECT DISTINCT billing_entity, charge_id, CAST(COALESCE(total_charge, 0) AS DECIMAL(18,2)) AS amount
    FROM charge_ledger WHERE billing_entity IS NOT NULL
      AND billing_entity NOT IN (SELECT billing_entity FROM entity_directory)) GROUP BY 1)
SELECT s.billing_entity, CASE WHEN COUNT(d.billing_entity) = 1 THEN MIN(d.billing_entity) END AS matched_entity,
       CAST(COUNT(d.billing_entity) AS INT) AS n_matches, n_charges, CAST(ROUND_EVEN(total, 2) AS DOUBLE) AS total
FROM stray s LEFT JOIN entity_directory d ON lower(trim(s.billing_entity, ' ')) = lower(trim(d.billing_entity, ' '))
GROUP BY s.billing_entity, n_charges, total"""
