"""Builders of small DataFrames for worked cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

PANEL_SCHEMA = T.StructType([
    T.StructField("billing_entity", T.StringType()), T.StructField("ds", T.DateType()),
    T.StructField("y", T.DoubleType()), T.StructField("charge_count", T.LongType()),
])


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def days(start: str, n: int) -> list[dt.date]:
    s = d(start)
    return [s + dt.timedelta(days=i) for i in range(n)]


def panel(spark, rows):
    """Rows of ``(entity, 'YYYY-MM-DD', y)`` as a daily panel with charge_count 1."""
    return spark.createDataFrame([(e, d(s) if isinstance(s, str) else s, float(y), 1) for e, s, y in rows],
                                 PANEL_SCHEMA)


def series(spark, entity: str, start: str, values):
    return panel(spark, [(entity, day, v) for day, v in zip(days(start, len(values)), values)])
