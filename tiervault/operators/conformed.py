"""A clean event table: every event once, with repaired tiers and typed promotion fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiervault.functions.jsonlines import variant_whole_number, with_line_object
from tiervault.operators.events import TIER_NAMES, trimmed, valid_events

#: A misspelt tier is repaired if it takes at most this many insertions, deletions and replacements.
MAX_EDITS = 2

_COPY_ORDER = ["ingested_at", "source_file", "user_id", "subscription_tier", "transaction_date", "channel", "rescued_data"]


def _shortened(text: Column, times: int) -> Column:
    """The text and every text that is left after deleting up to ``times`` of its characters."""
    found = F.array(text)
    for _ in range(times):

        def one_less(t: Column) -> Column:
            places = F.when(F.length(t) > 0, F.sequence(F.lit(1), F.length(t))).otherwise(F.array().cast("array<int>"))
            return F.transform(places, lambda i: F.concat(F.substr(t, F.lit(1), i - 1), F.substr(t, i + 1)))

        found = F.array_distinct(F.concat(found, F.flatten(F.transform(found, one_less))))
    return found


def nearest_names(texts: DataFrame, names: Sequence[str], max_edits: int = MAX_EDITS) -> DataFrame:
    """For each distinct text of the column ``text`` the name it was meant to be: text, name.

    That is the name it becomes with the fewest single-character edits, ignoring case and outer white space, if
    these are at most ``max_edits`` and no other name is as near. Texts without such a name have no row.

    Two texts within k edits have a common rest after deleting up to k characters from each. These rests
    are the join key, so texts meet only names that can be near; the edit distance is computed for those alone.
    """
    longest = max((len(n) for n in names), default=0) + max_edits
    plain = texts.select("text").distinct().withColumn("plain", F.lower(trimmed("text"))).where(F.length("plain") <= longest)
    known = texts.sparkSession.createDataFrame([(n, n.lower()) for n in names], "name string, name_plain string")
    left = plain.withColumn("rest", F.explode(_shortened(F.col("plain"), max_edits)))
    right = known.withColumn("rest", F.explode(_shortened(F.col("name_plain"), max_edits)))
    pairs = left.join(right, "rest").select("text", "name", F.levenshtein("plain", "name_plain").alias("edits")).distinct()
    best = pairs.where(F.col("edits") <= max_edits).groupBy("text", "edits").agg(F.min("name").alias("name"), F.count("*").alias("names"))
    nearest = best.groupBy("text").agg(F.min(F.struct("edits", "names", "name")).alias("best"))
    return nearest.where("best.names = 1").select("text", F.col("best.name").alias("name"))


def conformed_events(raw: DataFrame, names: Sequence[str] = TIER_NAMES) -> DataFrame:
    """One row per event id with a valid event, from the copy that was ingested first.

    account (the user id without outer white space), event_date, subscription_tier (repaired, NULL if it can't be),
    raw_tier, channel, and promo_code (text) and coupon_pct (whole number) from ``rescued_data``.
    """
    copies = valid_events(raw).where(F.col("event_id").isNotNull())
    # The day follows from transaction_date, so it doesn't change the order of copies.
    first = copies.groupBy("event_id").agg(F.min(F.struct(*_COPY_ORDER, "event_date")).alias("first")).select("event_id", "first.*")
    meant = nearest_names(copies.select(F.col("subscription_tier").alias("text")), names)
    named = first.join(meant, first["subscription_tier"] == meant["text"], "left")
    fields = with_line_object(named.select("*"), "rescued_data", "fields")
    promo, coupon = F.col("fields")["promo_code"], F.col("fields")["coupon_pct"]
    return fields.select(
        "event_id", trimmed("user_id").alias("account"), "event_date", F.col("name").alias("subscription_tier"),
        F.col("subscription_tier").alias("raw_tier"), "channel",
        F.when(F.schema_of_variant(promo) == "STRING", F.try_variant_get(promo, "$", "string")).alias("promo_code"),
        variant_whole_number(coupon).cast("bigint").alias("coupon_pct"),
    )
