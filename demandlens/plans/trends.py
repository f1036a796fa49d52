"""Reports that end in a numerical step over daily counts.

All events are counted with Spark's own functions.  Only the counts, a row for each
experiment and day, are then handed to numpy on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandlens.operators import trends
from demandlens.session import ensure_utc
from demandlens.sources.tables import read_table


def conversion_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each experiment's conversion up to each day, with bounds that allow looking every day."""
    ensure_utc(spark)
    return trends.conversion_monitor(read_table(spark, tables_dir, "tracking"))


def demand_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods in which each experiment's daily demand kept its level."""
    ensure_utc(spark)
    return trends.demand_shifts(read_table(spark, tables_dir, "tracking"))
