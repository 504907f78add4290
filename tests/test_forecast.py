"""The volatility forecast: its rows against plain Python, and its error."""

import statistics

import pytest
from pyspark.sql import functions as F

from quotestream.operators import forecast
from quotestream.operators.reconciliation import topic_prices
from quotestream.plans import gold
from quotestream.sources.tables import read_table
from tests.helpers import assert_same_rows


def by_hand(silver):
    """(coin, ts, past, next) of the test hours."""
    prices = {(r.coin_id, r.h): r.price for r in silver}

    def spread(coin, hours):
        pairs = [(prices.get((coin, h)), prices.get((coin, h - 1))) for h in hours]
        returns = [a / b - 1 for a, b in pairs if a and b and 0 < a < float("inf") and 0 < b < float("inf")]
        return statistics.stdev(returns) if len(returns) > 1 else None

    latest = max(r.h for r in silver)
    rows = [(r.coin_id, r.ts, spread(r.coin_id, range(r.h - 23, r.h + 1)), spread(r.coin_id, range(r.h + 1, r.h + 25)))
            for r in silver if latest - 47 <= r.h <= latest - 24]
    return [r for r in rows if None not in r]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_forecast_rows_and_error(spark, data_root, dataset):
    tables = f"{data_root}/{dataset}"
    found = gold.forecast_volatility_24h_job(spark, tables).collect()
    silver = topic_prices(read_table(spark, tables, "bronze_ticks")).checkpoint()
    assert_same_rows([tuple(r)[:4] for r in found], by_hand(silver.collect()))
    training, _ = forecast.split_by_time(forecast.volatility_rows(silver), silver.agg(F.max("h")).first()[0])
    if len(found) >= 200 and training.count() >= 200:
        constant = training.agg(F.avg("next_vol_24h")).first()[0]
        error = statistics.fmean(abs(r.predicted_vol_24h - r.next_vol_24h) for r in found)
        print(dataset, len(found), error, statistics.fmean(abs(constant - r.next_vol_24h) for r in found))
        assert error < statistics.fmean(abs(constant - r.next_vol_24h) for r in found)
