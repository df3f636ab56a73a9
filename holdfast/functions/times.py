"""Timezone-naive timestamp arithmetic. Results are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, unix_date

EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a TIMESTAMP_NTZ literal."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def elapsed_days(start: Column, end: Column) -> Column:
    """Count 24-hour periods from `start` to `end`, rounded down: +1 hour gives 0 and -1 hour gives -1."""
    interval = end.cast("timestamp_ntz") - start.cast("timestamp_ntz")
    return unix_date((timestamp_ntz_literal(EPOCH) + interval).cast("date")).cast(
        "bigint"
    )
