"""Rewrite a table clustered by one column.

Each output file covers a range of keys that no other file overlaps, so readers skip files by their
min/max statistics. A key with more rows than a file should hold gets files that hold nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _keys_below(key: Column, known: list) -> Column:
    """How many of the ordered ``known`` keys are less than ``key``, by halving the range that is left."""
    ordered = F.array(*[F.lit(k) for k in known])

    def halve(left: Column, _: Column) -> Column:
        middle = F.floor((left["low"] + left["high"]) / 2).cast("int")
        less = F.get(ordered, middle) < key
        open_yet = left["low"] < left["high"]
        return F.struct(
            F.when(open_yet & less, middle + 1).otherwise(left["low"]).alias("low"),
            F.when(open_yet & ~less, middle).otherwise(left["high"]).alias("high"),
        )

    whole = F.struct(F.lit(0).alias("low"), F.lit(len(known)).alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(len(known).bit_length())), whole, halve)["low"]


def write_clustered(df: DataFrame, path: str, column: str, *, rows_per_file: int = 5_000_000) -> None:
    """Write ``df`` into the new folder ``path``, about ``rows_per_file`` rows to a file.

    One count per key finds the keys that need several files (at most row count / ``rows_per_file``
    of them). They and the gaps between them are numbered in key order as ``segment``, NULL keys
    first. All rows are then written at once, sorted by segment and key, with a folder per segment;
    only the rows of the numerous keys are spread at random within theirs.
    """
    key = F.col(column)
    counts = df.groupBy(column).count()
    rows = counts.agg(F.sum("count")).first()[0] or 0
    numerous = [r[0] for r in counts.where(key.isNotNull() & (F.col("count") > rows_per_file)).select(column).collect()]

    segment, spread = F.lit(0), key.isNull()
    if numerous:
        below = _keys_below(key, sorted(numerous))
        alone = F.get(F.array(*[F.lit(k) for k in sorted(numerous)]), below) == key
        segment = 2 * below + F.coalesce(alone, F.lit(False)).cast("int")
        spread = spread | F.coalesce(alone, F.lit(False))
    placed = df.withColumn("segment", F.when(key.isNull(), -1).otherwise(segment))
    placed = placed.withColumn("place", F.when(spread, F.xxhash64(*df.columns)).otherwise(0))
    ranges = placed.repartitionByRange(max(1, -(-rows // rows_per_file)), "segment", column, "place")
    ranges.sortWithinPartitions("segment", column).drop("place").write.partitionBy("segment").parquet(path)


def write_two_way(df: DataFrame, path: str, first: str, second: str, *, rows_per_file: int = 2_000_000) -> None:
    """Write ``df`` into the new folder ``path`` so that a lookup by either column skips most files.

    The table is cut into as many ranges of ``first`` as each of them is then cut into ranges of ``second``: of n
    files, a value of either column lies in about the square root of n. A value of ``first`` with very many
    rows is spread over several of its ranges, one of ``second`` over neighbouring files.
    """
    files = max(1, -(-df.count() // rows_per_file))
    ranges = df.repartitionByRange(max(1, round(files**0.5)), first, second).withColumn("range", F.spark_partition_id())
    placed = ranges.withColumn("place", F.xxhash64(*df.columns)).repartitionByRange(files, "range", second, "place")
    placed.sortWithinPartitions(first, second).drop("range", "place").write.parquet(path)
