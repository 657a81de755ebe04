"""Small arithmetic helpers with explicit null handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quantiles used to summarise distributions in reports.
QUANTILES = (0.1, 0.5, 0.9)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def sum_where(condition: Column, value: Column) -> Column:
    """Sum the value over a group's rows that match the condition; 0 if none match."""
    return F.sum(F.when(condition, value).otherwise(0))


def quantile_columns(values: Column) -> list[Column]:
    """Unpack an array of :data:`QUANTILES` values into the columns ``p10``, ``p50`` and ``p90``."""
    return [
        values[index].alias(f"p{100 * quantile:.0f}")
        for index, quantile in enumerate(QUANTILES)
    ]


def floor_time(timestamp: Column, interval_seconds: int) -> Column:
    """Truncate a timestamp to the start of its UTC interval, regardless of the session time zone."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(interval_seconds * 1_000_000))
    )
