"""Explicit schemas of the input tables and readers that apply them.

Reading with a declared schema keeps the plan stable (no inference pass over
the files) and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LEDGER_SCHEMA = T.StructType([
    T.StructField("charge_id", T.LongType()),
    T.StructField("billing_entity", T.StringType()),
    T.StructField("posted_date", T.TimestampNTZType()),
    T.StructField("total_charge", T.DoubleType()),
    T.StructField("charge_count", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("memo", T.StringType()),
])

DIRECTORY_SCHEMA = T.StructType([
    T.StructField("entity_id", T.LongType()),
    T.StructField("billing_entity", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("opened_on", T.DateType()),
    T.StructField("excluded", T.BooleanType()),
])

HOLIDAY_RULES_SCHEMA = T.StructType([
    T.StructField("rule_key", T.StringType()),
    T.StructField("holiday_class", T.StringType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day_of_month", T.IntegerType()),
    T.StructField("weekday", T.IntegerType()),
    T.StructField("nth", T.IntegerType()),
    T.StructField("observed", T.BooleanType()),
])

PARAM_LISTS_SCHEMA = T.StructType([
    T.StructField("param_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("param_name", T.StringType()),
    T.StructField("param_values", T.ArrayType(T.DoubleType())),
])

PARAMS_STRUCT = T.StructType([
    T.StructField("p", T.IntegerType()),
    T.StructField("d", T.IntegerType()),
    T.StructField("q", T.IntegerType()),
    T.StructField("seasonal_p", T.IntegerType()),
    T.StructField("seasonal_d", T.IntegerType()),
    T.StructField("seasonal_q", T.IntegerType()),
    T.StructField("period", T.IntegerType()),
    T.StructField("n_changepoints", T.IntegerType()),
    T.StructField("changepoint_prior_scale", T.DoubleType()),
])

CANDIDATE_SCORES_SCHEMA = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("billing_entity", T.StringType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("family", T.StringType()),
    T.StructField("candidate_id", T.IntegerType()),
    T.StructField("params", PARAMS_STRUCT),
    T.StructField("n_fit", T.IntegerType()),
    T.StructField("aic", T.DoubleType()),
    T.StructField("train_mape", T.DoubleType()),
    T.StructField("val_mape", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("refit_aic", T.DoubleType()),
    T.StructField("refit_status", T.StringType()),
    T.StructField("scored_at", T.TimestampNTZType()),
])

CANDIDATE_FORECASTS_SCHEMA = T.StructType([
    T.StructField("forecast_id", T.LongType()),
    T.StructField("billing_entity", T.StringType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("family", T.StringType()),
    T.StructField("candidate_id", T.IntegerType()),
    T.StructField("ds", T.DateType()),
    T.StructField("yhat", T.DoubleType()),
    T.StructField("yhat_lower", T.DoubleType()),
    T.StructField("yhat_upper", T.DoubleType()),
])

SCHEMAS = {
    "charge_ledger": LEDGER_SCHEMA,
    "entity_directory": DIRECTORY_SCHEMA,
    "holiday_rules": HOLIDAY_RULES_SCHEMA,
    "param_lists": PARAM_LISTS_SCHEMA,
    "candidate_scores": CANDIDATE_SCORES_SCHEMA,
    "candidate_forecasts": CANDIDATE_FORECASTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))

