"""Column roles of the price model and the spellings of missing values."""

from __future__ import annotations

from dataclasses import dataclass

# The nine categorical inputs, in model order.
CATEGORICAL = (
    "manufacturer", "model", "condition", "fuel", "transmission",
    "drive", "type", "paint_color", "state",
)
# The three numeric inputs, in model order, after the categoricals.
NUMERIC = ("year", "car_age", "odometer")
FEATURES = CATEGORICAL + NUMERIC
TARGET = "price"
KEY = "listing_id"

# Category spellings that the training rule maps to 'unknown' once the value is
# stripped and lower-cased.
MISSING_SPELLINGS = ("", "nan", "none")
UNKNOWN = "unknown"
# Spellings a data-quality profile counts as a sentinel (stripped, lower-cased).
SENTINEL_SPELLINGS = ("", "nan", "none", "null", "n/a", "unknown")

DEFAULT_MODEL = "used_car_price"
DEFAULT_VERSION = "13"
OUTPUT_NAME = "predicted_price"


@dataclass(frozen=True)
class FeatureSpec:
    """Which columns are categorical, numeric, the label and the row key."""

    categorical: tuple[str, ...] = CATEGORICAL
    numeric: tuple[str, ...] = NUMERIC
    target: str = TARGET
    key: str = KEY

    @property
    def features(self) -> tuple[str, ...]:
        return self.categorical + self.numeric


CARS = FeatureSpec()
