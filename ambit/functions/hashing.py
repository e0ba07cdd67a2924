"""Hash-based salting and sampling. Unlike ``rand()``, both are deterministic on task retry."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_SAMPLE_BUCKETS = 2**52


def salt(num_buckets: int | Column, *columns: str | Column) -> Column:
    """Hash ``columns`` to a uniformly distributed bucket from 0 to ``num_buckets - 1``."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets))


def in_sample(fraction: float, *columns: str | Column) -> Column:
    """Return true for about ``fraction`` of the values of ``columns``, independent of ``salt``."""
    threshold = math.ceil(min(fraction, 1.0) * _SAMPLE_BUCKETS)
    return salt(_SAMPLE_BUCKETS, F.lit("sample"), *columns) < threshold
