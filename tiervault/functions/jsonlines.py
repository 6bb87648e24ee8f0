"""Classify and parse landing lines, one JSON object per line.

A landing line is *blank* when it is empty or white space only, an *object line* when it is
exactly one JSON object, and *malformed* otherwise (truncated JSON, junk text, a bare
``null``, an array, two values on one line). Object lines yield the declared event fields;
their other fields are kept, in order of appearance, as a JSON object text in
``rescued_data``. Malformed lines keep their whole text in ``rescued_data``.

Parsing runs in the JVM: ``from_json`` into ``MAP<STRING, VARIANT>`` keeps every field with
its JSON type and order, so no Python touches a line.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiervault.functions._cols import as_col

# Fields of a landing event that the raw table stores in their own columns.
DECLARED_FIELDS = ("event_id", "user_id", "subscription_tier", "transaction_date", "channel")

_INTEGER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\([0-9]+,0\))$"
# A JSON string literal, written with possessive quantifiers so long strings cannot
# exhaust the regex engine's stack.
_STRING_LITERAL = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_FLAT_OBJECT = r"^[ \t\r\n]*+\{[^\[\]{}]*+\}[ \t\r\n]*+$"


# Only what the JSON standard allows counts as an object.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_blank(line: Column | str) -> Column:
    """True for an empty line or one of Unicode white space only."""
    return as_col(line).rlike(r"^\p{IsWhite_Space}*$")


def _single_object(line: Column, wrapped: Column) -> Column:
    # As many opening as closing brackets outside strings: taking out either kind leaves the same length. A line
    # with no bracket between its first brace and its last needs no such count.
    bare = F.regexp_replace(line, _STRING_LITERAL, "")
    balanced = F.length(F.translate(bare, "[{", "")) == F.length(F.translate(bare, "]}", ""))
    return line.rlike(r"^[ \t\r\n]*\{") & (F.size(wrapped) == 1) & F.when(line.rlike(_FLAT_OBJECT), F.lit(True)).otherwise(balanced)


def _wrapped(line: Column) -> Column:
    return F.from_json(F.concat(F.lit("["), line, F.lit("]")), "array<map<string,variant>>", _STRICT)


def with_line_object(df: DataFrame, line: str = "line", out: str = "line_object") -> DataFrame:
    """Add ``out``: the line's object as ``MAP<STRING, VARIANT>``, NULL unless an object line.

    The line is parsed wrapped in brackets as a one-element array: ``from_json`` reads the
    first value only, so the wrapper turns most trailing content into a parse failure or a
    second element. Brackets outside string literals must also balance, which catches a
    stray closing bracket that would end the wrapper early.

    The parse is its own projection, so Catalyst keeps one parse per line instead of
    inlining it into every expression that reads the object.
    """
    cols = [F.col(c) for c in df.columns]
    staged = df.select(*cols, _wrapped(F.col(line)).alias("__wrapped"))
    single = _single_object(F.col(line), F.col("__wrapped"))
    return staged.select(*cols, F.when(single, F.col("__wrapped").getItem(0)).alias(out))


def with_line_kind(df: DataFrame, line: str = "line", out: str = "kind", obj: str = "line_object") -> DataFrame:
    """Add ``obj`` (see :func:`with_line_object`) and ``out``: blank, object or malformed."""
    parsed = with_line_object(df, line, obj)
    c = F.col(line)
    kind = (
        F.when(c.isNull() | is_blank(c), F.lit("blank"))
        .when(F.col(obj).isNotNull(), F.lit("object"))
        .otherwise(F.lit("malformed"))
    )
    return parsed.withColumn(out, kind)


def _variant_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def variant_text(v: Column) -> Column:
    """A JSON value as text: strings unquoted and exact, other values as JSON, null as NULL."""
    return F.try_variant_get(v, "$", "string")


def variant_whole_number(v: Column) -> Column:
    """A JSON whole number that fits in 64 bits as ``BIGINT``; anything else NULL."""
    return F.when(
        v.isNotNull() & ~F.is_variant_null(v) & _variant_type(v).rlike(_INTEGER_TYPES),
        F.try_variant_get(v, "$", "bigint"),
    )


def rescued_fields(fields: Column, keep: Callable[[Column, Column], Column]) -> Column:
    """The fields for which ``keep(name, value)`` holds, as a JSON object text in input order; NULL if none."""
    extra = F.filter(F.map_entries(fields), lambda e: keep(e["key"], e["value"]))
    pairs = F.transform(
        extra,
        lambda e: F.concat(F.to_json(e["key"].cast("variant")), F.lit(": "), F.to_json(e["value"])),
    )
    return F.when(F.size(extra) > 0, F.concat(F.lit("{"), F.array_join(pairs, ", "), F.lit("}")))


def parse_event_lines(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Event columns for each row of ``df`` (plus the ``keep`` columns), one parse per line."""
    parsed = with_line_object(df.select(*keep, line), line, "__obj")
    values = parsed.select(
        *keep,
        F.col(line),
        F.col("__obj"),
        *[F.col("__obj").getItem(k).alias(f"__v_{k}") for k in DECLARED_FIELDS],
    )
    # A line that is not an object has a NULL object, so every field below is NULL for it.
    return values.select(
        variant_whole_number(F.col("__v_event_id")).cast("bigint").alias("event_id"),
        variant_text(F.col("__v_user_id")).alias("user_id"),
        variant_text(F.col("__v_subscription_tier")).alias("subscription_tier"),
        variant_text(F.col("__v_transaction_date")).alias("transaction_date"),
        variant_text(F.col("__v_channel")).alias("channel"),
        F.when(F.col("__obj").isNotNull(), rescued_fields(F.col("__obj"), lambda name, _: ~name.isin(*DECLARED_FIELDS)))
        .otherwise(F.col(line))
        .alias("rescued_data"),
        *keep,
    )


def value_kind(v: Column) -> Column:
    """JSON kind of a value for schema inference.

    ``'null'``, ``'whole'`` (integer within 64 bits), ``'wide'`` (integer beyond 64 bits),
    ``'fraction'`` (other number), ``'boolean'`` or ``'other'`` (string, object, array).
    """
    t = _variant_type(v)
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit("null"))
        .when(t.rlike(_INTEGER_TYPES) & F.try_variant_get(v, "$", "bigint").isNotNull(), F.lit("whole"))
        .when(t.rlike(_INTEGER_TYPES), F.lit("wide"))
        .when(t.rlike(r"^(DECIMAL|DOUBLE|FLOAT)"), F.lit("fraction"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("other"))
    )


def typed_value(v: Column, spark_type: str) -> Column:
    """A JSON value as ``bigint``, ``double``, ``boolean`` or ``string``; NULL if it is null or doesn't fit.

    Every value fits ``string``, every number ``double``, and whole numbers within 64 bits fit ``bigint``.
    """
    if spark_type == "string":
        return variant_text(v)
    if spark_type == "bigint":
        return variant_whole_number(v)
    kinds = {"double": ("whole", "wide", "fraction"), "boolean": ("boolean",)}[spark_type]
    return F.when(value_kind(v).isin(*kinds), F.try_variant_get(v, "$", spark_type))
