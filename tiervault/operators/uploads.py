"""Landing files that were uploaded again, under a new name or under one already committed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiervault.functions.jsonlines import DECLARED_FIELDS, is_blank, parse_event_lines
from tiervault.operators.landing import pending_lines


def skipped_lines(lines: DataFrame, committed: DataFrame) -> DataFrame:
    """The parsed non-blank lines that ingest skips because the log lists their file already.

    Returns the event columns with file_path, line_no and the line's text.
    """
    skipped = lines.join(committed.select("file_path").distinct(), "file_path", "left_semi").where(~is_blank("line"))
    return parse_event_lines(skipped.withColumn("text", F.col("line")), "line", keep=("file_path", "line_no", "text"))


def unseen_events(parsed: DataFrame, raw: DataFrame) -> DataFrame:
    """The parsed lines whose event id no raw row has; repeated lines are all kept."""
    known = raw.where(F.col("event_id").isNotNull()).select("event_id").distinct()
    return parsed.where(F.col("event_id").isNotNull()).join(known, "event_id", "left_anti")


def _content(df: DataFrame, file: str) -> DataFrame:
    """How often each file holds each event: file, event, times. Lines without any field compare by their text."""
    text = F.when(F.coalesce(*[F.col(c).cast("string") for c in DECLARED_FIELDS]).isNull(), F.col("rescued_data"))
    event = F.to_json(F.struct(*DECLARED_FIELDS, text.alias("text")))
    return df.groupBy(F.col(file).alias("file"), event.alias("event")).agg(F.count(F.lit(1)).alias("times"))


def repeated_files(lines: DataFrame, committed: DataFrame, raw: DataFrame) -> DataFrame:
    """Pending files all of whose lines repeat rows of one committed file, with that file.

    A file is compared only with the committed files that hold its rarest line. A line that
    stands in very many files therefore pairs none of them up, and no pair is missed.

    Contents are sorted and merged, never broadcast: packed columns look small to the planner, and their
    texts would fill the driver.
    """
    pending = pending_lines(lines, committed).where(~is_blank("line"))
    new = _content(parse_event_lines(pending, "line", keep=("file_path",)), "file_path")
    paths = committed.select(F.col("file_path").alias("source_file")).distinct()
    old = _content(raw.join(paths, "source_file", "left_semi"), "source_file")

    holders = old.groupBy("event").agg(F.count(F.lit(1)).alias("files"))
    rarest = new.join(holders.hint("merge"), "event", "left").groupBy("file").agg(
        F.min(F.struct(F.coalesce("files", F.lit(0)).alias("files"), "event")).alias("rarest"),
        F.sum("times").alias("lines"),
        F.count(F.lit(1)).alias("events"),
    )
    known = rarest.where("rarest.files > 0").select("file", "lines", "events", F.col("rarest.event").alias("event"))
    pairs = known.join(old.select("event", F.col("file").alias("committed_path")).hint("merge"), "event").drop("event")
    theirs = old.select(F.col("file").alias("committed_path"), "event", F.col("times").alias("available"))
    shared = pairs.join(new.hint("merge"), "file").join(theirs.hint("merge"), ["committed_path", "event"]).where("times <= available")
    whole = shared.groupBy("file", "committed_path", "lines", "events").agg(F.count(F.lit(1)).alias("found")).where("found = events")
    sizes = old.groupBy(F.col("file").alias("committed_path")).agg(F.sum("times").alias("rows"))
    return whole.join(sizes, "committed_path").select(
        F.col("file").alias("file_path"), "committed_path", "lines", (F.col("lines") == F.col("rows")).alias("complete")
    )
