"""A ledger delivered as CSV files under any column names.

The columns are bound to their roles once, here at the source; everything
after it works with the ledger's own column names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Stands for a quoted empty field while the files are read, to tell it from a missing one.
EMPTY = "﷐"


#: A line of whole fields: each is quoted from end to end, with inner quotes doubled, or has no quote at all.
_FIELD = '(?:(?:"[^"]*+")++|[^",]*+)'
WHOLE_FIELDS = f"^{_FIELD}(?:,{_FIELD})*+$"


@dataclass(frozen=True)
class ColumnRoles:
    """Which CSV column holds what. ``measure`` and ``charge_id`` may be None.

    Without a charge id every line is a charge of its own, so a line that is
    delivered twice counts twice.
    """

    entity: str = "billing_entity"
    date: str = "posted_date"
    value: str = "total_charge"
    measure: str | None = "charge_count"
    charge_id: str | None = "charge_id"


def lines_are_records(spark: SparkSession, path: str) -> bool:
    """Whether no record of the CSV files at ``path`` spans lines, so that they can be split at any line."""
    line = F.col("value")
    blank = line.rlike(r"^[\x00-\x20]+$")
    odd = line.contains("\r") | blank | (line.contains('"') & ~line.rlike(WHOLE_FIELDS))
    return spark.read.option("lineSep", "\n").text(path).where(odd).isEmpty()


def read_csv_ledger(spark: SparkSession, path: str, roles: ColumnRoles = ColumnRoles(),
                    date_format: str | None = None) -> DataFrame:
    """The CSV files with a header at ``path`` as a ledger, in the columns of the ``charge_ledger`` table.

    Fields may be quoted; a quote inside is doubled, and line breaks, commas
    and backslashes inside are text. Text is taken unchanged, and ``""`` is an
    empty text while nothing at all is a missing one. ``date_format`` is a
    Spark datetime pattern; by default dates are in ISO form, with or without
    a time. A date or number that can't be read is an error, never a silent
    gap. All files of a delivery need the same header: a differing one is an
    error too. Further columns are ignored. ``loaded_at`` and ``source_file``
    are the file's own time and name.

    Many tasks share a large file if each of its lines is a record. Where a
    quoted line break is found, or a carriage return, every file is read by one
    task: deliver such ledgers as many files.
    """
    raw = (spark.read.option("header", True).option("enforceSchema", False)
           .option("multiLine", not lines_are_records(spark, path))
           .option("quote", '"').option("escape", '"').option("emptyValue", EMPTY).option("maxCharsPerColumn", -1)
           .csv(path))
    wanted = [c for c in (roles.entity, roles.date, roles.value, roles.measure, roles.charge_id) if c is not None]
    absent = [c for c in wanted if c not in raw.columns]
    if absent:
        raise ValueError(f"the CSV files have no column {', '.join(map(repr, absent))}; they have {raw.columns}")

    def text(name: str | None):
        if name is None:
            return F.lit(None).cast("string")
        column = raw[f"`{name.replace('`', '``')}`"]
        return F.when(column == EMPTY, F.lit("")).otherwise(column)

    def value(name: str | None):
        return F.nullif(F.trim(text(name)), F.lit(""))

    posted = value(roles.date)
    posted = posted.cast("timestamp_ntz") if date_format is None else F.to_date(posted, date_format).cast("timestamp_ntz")
    line_id = F.monotonically_increasing_id() if roles.charge_id is None else value(roles.charge_id).cast("long")
    return raw.select(
        line_id.alias("charge_id"), text(roles.entity).alias("billing_entity"), posted.alias("posted_date"),
        value(roles.value).cast("double").alias("total_charge"), value(roles.measure).cast("long").alias("charge_count"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("loaded_at"),
        F.col("_metadata.file_name").alias("source_file"), F.lit(None).cast("string").alias("memo"))
