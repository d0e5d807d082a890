"""Places of rows in a sorted table, however many rows one group has."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# monotonically_increasing_id holds the partition above bit 33 and the row within it below.
_ROW_BITS = 33


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``place``: 0 for the first in the given order, nulls first, 1 for the next, and so on.

    The rows are sorted by ranges, so that no task holds more than its share; only
    the number of rows in each partition is added up in one place.
    """
    at = F.col("_at")
    listed = rows.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(at, _ROW_BITS).alias("_part")
    sizes = [(r["_part"], r["n"]) for r in listed.groupBy(part).agg(F.count("*").alias("n")).orderBy("_part").collect()]
    before, total = [], 0
    for number, n in sizes:
        before.append((number, total))
        total += n
    starts = rows.sparkSession.createDataFrame(before, "_part long, _before long")
    row = at.bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (
        listed.withColumn("_part", part)
        .join(F.broadcast(starts), "_part")
        .withColumn("place", F.col("_before") + row)
        .drop("_part", "_before", "_at")
    )


def placed(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with ``place`` within their group, its ``size`` in rows and ``first``, which sorts as the groups do.

    Null is a group of its own, before the others. Rows equal in the whole order
    may take each other's places.
    """
    listed = numbered(rows, group, *order).withColumnRenamed("place", "_all")
    groups = listed.groupBy(F.col(group).alias("_group")).agg(F.min("_all").alias("first"), F.count("*").alias("size"))
    return (
        listed.join(groups, F.col(group).eqNullSafe(F.col("_group")))
        .withColumn("place", F.col("_all") - F.col("first"))
        .drop("_all", "_group")
    )
