"""Calendar functions for ``timestamp_ntz`` columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of(ts: str) -> Column:
    return F.col(ts).cast("date")


def period_start(ts: str, period: str) -> Column:
    """Return the first day of the ``week`` (Monday), ``month`` or ``quarter`` containing ``ts``."""
    return F.trunc(day_of(ts), period)


def hour_start(ts: str) -> Column:
    """Truncate ``ts`` to the hour. Avoids ``date_trunc``, which shifts hours in a DST gap."""
    zero = F.lit(0)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.day(ts), F.hour(ts), zero, zero
    )
