"""A forecast of each coin's volatility over the next 24 hours.

The model is a linear regression between logarithms, so single wild hours
weigh little and its forecast is near the median, which keeps absolute errors
small. It sees each coin's volatility over a day, over three days and so far.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotestream.operators.features import by_coin, with_returns

FORECAST_COLUMNS = ["coin_id", "ts", "vol_24h", "next_vol_24h", "predicted_vol_24h"]
#: Hours ahead, which are also the hours of the latest volatility.
HORIZON = 24
#: Hours of test rows. Training rows end where their future can't reach into these.
TEST_HOURS = 24
#: Added before taking logarithms, as a quiet coin's volatility may be 0.
_LEAST = 1e-6
_INPUTS = ["log_day", "log_three_days", "log_so_far"]


def _log(c: str) -> Column:
    return F.log(F.col(c) + _LEAST)


def volatility_rows(silver: DataFrame) -> DataFrame:
    """Coin-hours of ``silver`` (coin_id, h, ts, price) with their volatility,
    that of the next 24 hours and the model's inputs. Only positive, finite
    prices give returns, and each span needs two returns or more."""
    usable = F.when((F.col("price") > 0) & (F.col("price") < float("inf")), F.col("price"))
    past, ahead = by_coin().rangeBetween(1 - HORIZON, 0), by_coin().rangeBetween(1, HORIZON)
    spread = F.stddev_samp("ret_1h")
    return (with_returns(silver.withColumn("price", usable)).select(
        "coin_id", "h", "ts", spread.over(past).alias("vol_24h"), spread.over(ahead).alias("next_vol_24h"),
        spread.over(by_coin().rangeBetween(-71, 0)).alias("vol_72h"),
        spread.over(by_coin().rangeBetween(Window.unboundedPreceding, 0)).alias("vol_so_far"),
        F.count("ret_1h").over(past).alias("n_past"), F.count("ret_1h").over(ahead).alias("n_ahead"))
        .where("n_past >= 2 AND n_ahead >= 2")
        .withColumns(dict(zip(_INPUTS, map(_log, ["vol_24h", "vol_72h", "vol_so_far"])))))


def split_by_time(rows: DataFrame, latest: int) -> tuple[DataFrame, DataFrame]:
    """Training and test rows, given the latest hour of the prices."""
    last_test = latest - HORIZON
    return (rows.where(F.col("h") <= last_test - TEST_HOURS - HORIZON + 1),
            rows.where(F.col("h").between(last_test - TEST_HOURS + 1, last_test)))


def train(rows: DataFrame) -> PipelineModel:
    """Fit the forecast on rows whose next 24 hours are known."""
    regression = LinearRegression(featuresCol="inputs", labelCol="log_next", predictionCol="log_forecast", regParam=1e-4)
    return Pipeline(stages=[VectorAssembler(inputCols=_INPUTS, outputCol="inputs"), regression]).fit(
        rows.withColumn("log_next", _log("next_vol_24h")))


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with the forecast as ``predicted_vol_24h``."""
    forecast = F.greatest(F.lit(0.0), F.exp("log_forecast") - _LEAST)
    return model.transform(rows).withColumn("predicted_vol_24h", forecast)


def forecast_errors(forecasts: DataFrame, constant: float) -> DataFrame:
    """One row: the forecast's mean absolute error, and that of always saying
    ``constant``."""
    return forecasts.agg(F.avg(F.abs(F.col("predicted_vol_24h") - F.col("next_vol_24h"))).alias("forecast_error"),
                         F.avg(F.abs(F.lit(constant) - F.col("next_vol_24h"))).alias("constant_error"))
