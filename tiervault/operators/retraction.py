"""Taking back a landing file that should not have been uploaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiervault.operators.restatement import history_from_events
from tiervault.sources.tables import DIMENSION_COLUMNS


def largest_file(committed: DataFrame) -> str | None:
    """Path of the committed file with the most rows; the smallest path among equals."""
    found = committed.orderBy(F.desc("rows_written"), "file_path").select("file_path").first()
    return found and found["file_path"]


def without_file(raw: DataFrame, path: str | None) -> DataFrame:
    """The raw events that came from other files. What another file delivered too stays."""
    return raw.where(~F.col("source_file").eqNullSafe(F.lit(path).cast("string")))


def changed_spells(raw: DataFrame, path: str | None, rebuilt: DataFrame) -> DataFrame:
    """Spells that only one history has: ``removed`` ones of all events, ``added`` ones of the rebuilt history.

    Only users with an event in the file can differ, so both histories are cut to them before they are compared.
    """
    users = raw.where(F.col("source_file") == F.lit(path)).where("user_id IS NOT NULL").select("user_id").distinct()
    before = history_from_events(raw.join(users, "user_id", "left_semi"))
    after = rebuilt.join(users, "user_id", "left_semi")
    sides = [side.select(*DIMENSION_COLUMNS, F.lit(change).alias("change")) for side, change in ((before, "removed"), (after, "added"))]
    spells = sides[0].unionByName(sides[1]).groupBy(*DIMENSION_COLUMNS)
    only = spells.agg(F.min("change").alias("change"), F.max("change").alias("other")).where(F.col("change") == F.col("other"))
    return only.select("user_id", "transaction_date", "change", "subscription_tier", "is_active", "end_date")
