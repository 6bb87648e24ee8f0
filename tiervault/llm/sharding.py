"""Shards of bounded size by extendible hashing.

Each row has a 64-bit hash. The directory lists prefixes of the hash's bits; a prefix whose rows
exceed the byte limit is split on its next bit, all others stay whole. Shards are therefore ranges of
the hash, and a row finds its shard by a search among their beginnings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiervault.llm.components import stored

SHARD_BYTES = 64 << 20
#: Bits by which a round refines what the round before left too large.
_STEP = 8
_MOST_BITS = 60


def _prefix(bits: int | Column) -> Column:
    """The first ``bits`` bits of the hash."""
    return F.expr(f"shiftrightunsigned(place, {64 - bits})") if bits else F.lit(0).cast("long")


def directory(sized: DataFrame, limit: int) -> list[tuple[int, int]]:
    """The shards as (bits, prefix) in the order of the hash, for rows of (place, size).

    Every shard's sizes add up to ``limit`` at most, unless it is a single row or its rows share one
    hash. What is returned has a row per shard, never per document.
    """
    total = sized.agg(F.sum("size")).first()[0] or 0
    done, shards, todo = 0, [], None
    bits = min(24, max(1, (total // limit).bit_length() + 2))
    while True:
        rows = sized if todo is None else sized.withColumn("cell", _prefix(done)).join(todo, "cell").drop("cell")
        cells = rows.groupBy(_prefix(bits).alias("cell")).agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
        levels = F.explode(F.sequence(F.lit(done), F.lit(bits))).alias("bits")
        above = F.expr(f"shiftrightunsigned(cell, {bits} - bits)")
        sums = cells.select("cell", "size", "rows", levels).groupBy("bits", above.alias("prefix")).agg(
            F.sum("size").alias("size"), F.sum("rows").alias("rows")
        )
        whole = (F.col("size") <= limit) | (F.col("rows") == 1) | (F.col("bits") >= _MOST_BITS)
        sums = stored(sums.withColumn("whole", whole), "shard-sizes")
        # A prefix is a shard if it is whole and the one above it is not.
        parent = sums.filter("NOT whole").select((F.col("bits") + 1).alias("bits"), F.col("prefix").alias("parent"))
        leaf = sums.filter("whole").withColumn("parent", F.expr("shiftrightunsigned(prefix, 1)"))
        leaf = leaf.join(parent, ["bits", "parent"], "left_semi").unionByName(leaf.filter(F.col("bits") == done))
        shards += [(r["bits"], r["prefix"]) for r in leaf.select("bits", "prefix").distinct().collect()]
        todo = stored(sums.filter((F.col("bits") == bits) & ~F.col("whole")).select(F.col("prefix").alias("cell")), "large-shards")
        if todo.isEmpty():
            return sorted(shards, key=lambda s: s[1] << (64 - s[0]))
        done, bits = bits, min(_MOST_BITS, bits + _STEP)


def with_shards(docs: DataFrame, limit: int = SHARD_BYTES) -> tuple[DataFrame, int]:
    """``docs`` with the columns ``shard`` (from 0) and ``shard_bytes_of_row``, and the number of shards.

    A row's size is that of its text in UTF-8. The hash covers doc_id and text, so many rows of one
    doc_id, or without one, still spread. Copies equal in both can't be told apart by any hash: if
    together they exceed the limit, they are dealt over shards of their own. A text above the limit is a shard by
    itself. Columns that already have these names are replaced.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    placed = docs.drop("shard", "shard_bytes_of_row").withColumn("shard_bytes_of_row", size)
    place = F.xxhash64("doc_id", "text")
    sized = stored(placed.select(place.alias("place"), F.col("shard_bytes_of_row").alias("size")), "row-sizes")
    shards = directory(sized, limit)
    starts = np.array([prefix << (64 - bits) if bits else 0 for bits, prefix in shards], np.uint64)

    @F.arrow_udf("int")
    def shard_of(places: pa.Array) -> pa.Array:
        at = places.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        return pa.array((np.searchsorted(starts, at, side="right") - 1).astype(np.int32))

    found = placed.withColumn("shard", shard_of(place))
    full = sized.groupBy("place").agg(F.sum("size").alias("size"), F.count("*").alias("copies")).filter(
        (F.col("size") > limit) & (F.col("copies") > 1)
    ).collect() if any(bits >= _MOST_BITS for bits, _ in shards) else []
    n = len(shards)
    for copies in full:
        each = max(1, limit // (copies["size"] // copies["copies"]))
        pages = -(-copies["copies"] // each)
        dealt = F.pmod(F.monotonically_increasing_id(), F.lit(pages)).cast("int") + n
        found = found.withColumn("shard", F.when(place == copies["place"], dealt).otherwise(F.col("shard")))
        n += pages
    return found, n


def write_shards(docs: DataFrame, folder: str, limit: int = SHARD_BYTES) -> None:
    """Write ``docs`` as Parquet files under ``folder``, one per shard that has rows."""
    found, n = with_shards(docs, limit)
    found.repartitionById(max(1, n), "shard").write.parquet(folder)
