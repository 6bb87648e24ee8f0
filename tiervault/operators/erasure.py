"""Rows of accounts that asked to be erased, in tables that name them in a column or only within a text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiervault.functions.jsonlines import parse_event_lines
from tiervault.operators.events import trimmed


def _without(rows: DataFrame, accounts: DataFrame, text: Column) -> DataFrame:
    """``rows`` without the accounts' own, and without those that have no user_id but name an account in ``text``.

    An account is named where it stands as a whole run of digits. Equal texts share their fate, so the text itself
    is the join key and repeated rows need no number.
    """
    accounts = accounts.select(trimmed("account").alias("account")).distinct()
    keyed = rows.withColumns({"__account": trimmed("user_id"), "__text": F.when(F.col("user_id").isNull(), text)})
    texts = keyed.where("__text IS NOT NULL").select("__text").distinct()
    runs = texts.select("__text", F.explode(F.regexp_extract_all("__text", F.lit("[0-9]+"), F.lit(0))).alias("account"))
    naming = runs.join(accounts, "account", "left_semi").select("__text").distinct()
    others = keyed.join(accounts.withColumnRenamed("account", "__account"), "__account", "left_anti")
    return others.join(naming, "__text", "left_anti").select(*rows.columns)


def events_without_accounts(raw: DataFrame, accounts: DataFrame) -> DataFrame:
    """Raw events that neither belong to nor name one of ``accounts`` (column ``account``)."""
    return _without(raw, accounts, F.col("rescued_data"))


def history_without_accounts(dim: DataFrame, accounts: DataFrame) -> DataFrame:
    """Spells of all other users. A spell without a user has no text that could name one, and stays."""
    return _without(dim, accounts, F.lit(None).cast("string"))


def lines_without_accounts(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Landing lines whose event belongs to no such account, or that have no user and name none."""
    others = [name for name in lines.columns if name != "line"]
    parsed = parse_event_lines(lines.withColumn("text", F.col("line")), "line", keep=(*others, "text"))
    kept = _without(parsed.select("user_id", *others, F.col("text").alias("line")), accounts, F.col("line"))
    return kept.select(*lines.columns)
