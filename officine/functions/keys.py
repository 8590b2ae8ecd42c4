"""Salt keys for distributing rows across partitions.

Apply them between the scan and the first shuffle, so that retried tasks generate the same keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, monotonically_increasing_id, when, xxhash64


def null_key_salt(key: str) -> Column:
    """Return a unique salt for each row with a null key. Group by key and salt to keep these rows separate."""
    return when(col(key).isNull(), monotonically_increasing_id())


def random_row_salt() -> Column:
    """Return a uniformly distributed salt that differs even between duplicate rows."""
    return xxhash64(monotonically_increasing_id())
