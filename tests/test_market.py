"""Market prices, price ranges and price curves against plainer computations over the same rows."""

import math
import re

import numpy as np
import pandas as pd
import pytest

from frames import data_dir
from valuator.plans import listings
from valuator.plans.common import clean_current


@pytest.fixture(scope="module")
def src():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def cars(spark, src):
    return clean_current(spark, src).toPandas()


def test_market_price_is_the_median_of_earlier_comparables(spark, src, cars):
    found = listings.comparable_prices(spark, src).toPandas().set_index("listing_id")
    assert len(found) == len(cars) and found.n_comparables.max() > 1
    for model, group in cars.groupby(["manufacturer", "model"]):
        for car in group.itertuples():
            age = car.posted_at - group.posted_at
            near = group[(age > pd.Timedelta(0)) & (age <= pd.Timedelta(days=90)) & ((group.year - car.year).abs() <= 1)]
            prices = near.price.dropna() if "unknown" not in model else near.price[:0]
            got = found.loc[car.listing_id]
            assert got.n_comparables == len(prices)
            assert got.market_price == prices.median() if len(prices) else math.isnan(got.market_price)
