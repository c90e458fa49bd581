"""One forecast model for all series together, for those too short or sparse for a model of their own.

Every series is brought to a common scale, its own recent level, so that all of
them tell the model how charges follow the weekday and the calendar. A series
adds what is its own: its level, and how its weekdays differ where it is old
enough to show it.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgercast.config import REGRESSORS

ENTITY = "billing_entity"
HORIZON = 92
#: Days around a day, and before the forecast, that make its level.
LEVEL_DAYS = 91
#: Weeks of the series' own weekdays, and how many days' worth of the common pattern they are weighed against.
PROFILE_DAYS, PRIOR_DAYS = 364, 4
#: Rare spikes count at most this many times the level when the model is trained.
MOST = 5.0
WEEKDAYS = [f"weekday_{k}" for k in range(7)]
INPUTS = ["own_weekday", *WEEKDAYS, *REGRESSORS]


def _scaled(rows: DataFrame) -> DataFrame:
    """Training and forecast rows with ``level``, ``ratio`` (training rows) and the model's inputs.

    ``rows`` has ``billing_entity``, ``ds``, ``y`` (null on the days to forecast)
    and the calendar regressors. The windows hold one series.
    """
    own = Window.partitionBy(ENTITY)
    near = own.orderBy("ds").rowsBetween(-(LEVEL_DAYS // 2), LEVEL_DAYS // 2)
    end = F.max(F.when(F.col("y").isNotNull(), F.col("ds"))).over(own)
    rows = rows.withColumn("end", end)
    latest = F.avg(F.when(F.col("ds") > F.date_sub("end", LEVEL_DAYS), F.abs("y"))).over(own)
    level = F.when(F.col("y").isNull(), latest).otherwise(F.avg(F.abs("y")).over(near))
    rows = rows.withColumn("level", level).withColumn("ratio", F.try_divide(F.col("y"), F.col("level")))
    rows = rows.withColumn("ratio", F.when(F.col("ratio").isNotNull(), F.greatest(F.least("ratio", F.lit(MOST)), F.lit(-MOST))))
    same = Window.partitionBy(ENTITY, F.weekday("ds"))
    recent = F.when(F.col("ds") > F.date_sub("end", PROFILE_DAYS), F.col("ratio"))
    mean = F.coalesce(F.avg(recent).over(own), F.lit(0.0))
    count, total = F.count(recent).over(same), F.coalesce(F.sum(recent).over(same), F.lit(0.0))
    rows = rows.withColumn("own_weekday", (total + PRIOR_DAYS * mean) / (count + PRIOR_DAYS))
    return rows.select("*", *[(F.weekday("ds") == k).cast("double").alias(c) for k, c in enumerate(WEEKDAYS)])


def _fit_and_forecast(rows: DataFrame) -> DataFrame:
    """Train on the rows with a value and forecast the others: ``billing_entity, ds, yhat``."""
    data = VectorAssembler(inputCols=INPUTS, outputCol="inputs").transform(_scaled(rows))
    training = data.where("ratio is not null").select("inputs", "ratio")
    asked = data.where("y is null").select(ENTITY, "ds", "level", "inputs")
    if training.isEmpty():
        return asked.select(ENTITY, "ds", F.lit(0.0).alias("yhat"))
    model = LinearRegression(featuresCol="inputs", labelCol="ratio", solver="normal", regParam=1e-4).fit(training)
    return model.transform(asked).select(ENTITY, "ds", (F.coalesce("level", F.lit(0.0)) * F.col("prediction")).alias("yhat"))


def pooled_forecast(features: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forecast the future days of every series, and its last known days as a test.

    ``features`` has each series' days followed by ``horizon`` days without a
    value, with the calendar regressors. Rows with role ``future`` come from the
    model of all days. Those with role ``test`` cover the last ``horizon`` known
    days of series with at least a week before them, from a model that saw no
    series' last ``horizon`` days.
    """
    own = Window.partitionBy(ENTITY)
    known = F.col("y").isNotNull()
    rows = (features.select(ENTITY, "ds", "y", *REGRESSORS)
            .withColumn("last", F.max(F.when(known, F.col("ds"))).over(own)).withColumn("days", F.count("y").over(own)))
    future = _fit_and_forecast(rows.drop("last", "days")).select(
        ENTITY, "ds", F.lit("future").alias("role"), F.lit(None).cast("double").alias("actual"), "yhat")
    held_out = F.col("ds") > F.date_sub("last", horizon)
    past = rows.where(known & (~held_out | (F.col("days") >= horizon + 7)))
    actual = past.where(held_out).select(ENTITY, "ds", F.col("y").alias("actual"))
    blind = past.withColumn("y", F.when(~held_out, F.col("y"))).drop("last", "days")
    test = _fit_and_forecast(blind).join(actual, [ENTITY, "ds"]).select(ENTITY, "ds", F.lit("test").alias("role"), "actual", "yhat")
    return future.unionByName(test)
