"""Range numbers for a sort key, from the key column alone.

Spark's own range partitioning samples the whole input plan, which would run
costly work before it twice. Here only the key is read to choose the bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def range_bounds(keys: DataFrame, column: str, ranges: int | None = None) -> list[int]:
    """Values that cut an integer column into about equal ranges, in ascending order.

    ``ranges`` defaults to the session's shuffle partitions. The result has
    fewer entries than that, however long the column is.
    """
    if ranges is None:
        ranges = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)]
    if not shares:
        return []
    found = keys.select(F.percentile_approx(column, shares, 10 * ranges)).first()[0]
    return sorted(set(found or []))
