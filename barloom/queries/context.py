"""Shared defaults and helpers for the predefined queries."""

import datetime

from pyspark.sql import SparkSession

from barloom.session import create_scratch_dir
from barloom.settings import Period
from barloom.warehouse import Warehouse

# Queries default to these fixed dates instead of the system clock, so results are reproducible.
RUN_DATE = datetime.date(2025, 3, 28)
NEXT_RUN_DATE = datetime.date(2025, 3, 31)
FIRST_MISSED_DAY = datetime.date(2025, 3, 12)
TRADING_PERIOD = Period(datetime.date(2024, 11, 1), datetime.date(2025, 3, 21))


def create_temp_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse seeded from the input tables that lasts until the application exits."""
    return Warehouse(spark, create_scratch_dir(spark), seed_dir=data_dir)
