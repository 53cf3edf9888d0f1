"""Cleaning and validation of raw prices and volumes.

Cleaning strips characters without interpreting them: ``-5.2`` becomes 5.2, ``31,50`` becomes 3150
and a volume of ``1200.0`` becomes 12000. ``operators.bronze_quality`` measures how often this
changes a value.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace

# Characters stripped from prices and volumes during cleaning.
NON_PRICE_CHAR_PATTERN = "[^0-9.]"
NON_VOLUME_CHAR_PATTERN = "[^0-9]"


def clean_price(text: Column) -> Column:
    """Keep only digits and dots and cast to double. Return null if the cast fails."""
    return regexp_replace(text, NON_PRICE_CHAR_PATTERN, "").try_cast("double")


def clean_volume(text: Column) -> Column:
    """Keep only digits and cast to bigint. Return null if none remain or the value overflows."""
    return regexp_replace(text, NON_VOLUME_CHAR_PATTERN, "").try_cast("bigint")


def is_valid_price(price: Column) -> Column:
    """Check that a price is positive and finite. NaN fails, as Spark orders it above infinity."""
    return (price > 0) & (price < math.inf)
