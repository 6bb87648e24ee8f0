"""Column functions: event days, line classification and parsing, prices."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tiervault.functions import event_day, priced_total, tier_price
from tiervault.functions.jsonlines import parse_event_lines, typed_value, with_line_kind, with_line_object


def one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("x")).first()["x"]


@pytest.mark.parametrize(
    "text, day",
    [
        ("2025-03-04", dt.date(2025, 3, 4)),
        ("2025-03-04T10:11:12Z", dt.date(2025, 3, 4)),
        ("2025-03-04 10:11", dt.date(2025, 3, 4)),
        ("2026-02-30", None),
        ("04/03/2025", None),
        ("2025-3-4", None),
        ("2025-03-04x", None),
        ("soon", None),
        ("", None),
        (None, None),
    ],
)
def test_event_day(spark, text, day):
    assert one(spark, event_day(F.col("v")), text) == day


def kind_of(spark, line):
    return with_line_kind(spark.createDataFrame([(line,)], "line string")).first()["kind"]


@pytest.mark.parametrize(
    "line, kind",
    [
        ('{"event_id": 1, "user_id": "a"}', "object"),
        ('  {"a": {"b": [1, 2]}}  ', "object"),
        ('{"a": "x}y"}', "object"),
        ('{"event_id": 7, "us', "malformed"),
        ("[]", "malformed"),
        ("null", "malformed"),
        ('{"a": 1} {"b": 2}', "malformed"),
        ('{"a": 1}, 5', "malformed"),
        ('{"a": 1}]', "malformed"),
        ("--- upload interrupted ---", "malformed"),
        ("", "blank"),
        ("   \t", "blank"),
    ],
)
def test_line_kind(spark, line, kind):
    assert kind_of(spark, line) == kind


def parse(spark, line):
    return parse_event_lines(spark.createDataFrame([(line,)], "line string")).first().asDict()


def test_parse_keeps_text_and_rescues_extra_fields(spark):
    row = parse(
        spark,
        '{"event_id": 12, "user_id": 100000180656, "subscription_tier": " Premium", '
        '"transaction_date": "2026-01-01", "promo_code": "été-1", "coupon_pct": 15}',
    )
    assert row == {
        "event_id": 12,
        "user_id": "100000180656",
        "subscription_tier": " Premium",
        "transaction_date": "2026-01-01",
        "channel": None,
        "rescued_data": '{"promo_code": "été-1", "coupon_pct": 15}',
    }


def test_parse_non_whole_event_id_is_null(spark):
    row = parse(spark, '{"event_id": 1.5, "user_id": "u", "channel": null}')
    assert row["event_id"] is None and row["user_id"] == "u" and row["channel"] is None
    assert row["rescued_data"] is None
    assert parse(spark, '{"event_id": 9223372036854775808}')["event_id"] is None
    assert parse(spark, '{"event_id": "77"}')["event_id"] is None


def test_parse_malformed_keeps_line(spark):
    line = '{"event_id": 74355655894'
    row = parse(spark, line)
    assert row == {
        "event_id": None,
        "user_id": None,
        "subscription_tier": None,
        "transaction_date": None,
        "channel": None,
        "rescued_data": line,
    }


def test_long_string_values_parse(spark):
    # A promotion code several KB long, made up for the test.
    code = "spring-" * 2000
    row = parse(spark, '{"event_id": 5, "user_id": "u", "promo_code": "%s"}' % code)
    assert row["rescued_data"] == '{"promo_code": "%s"}' % code
    assert kind_of(spark, '{"promo_code": "%s"' % code) == "malformed"


@pytest.mark.parametrize(
    "tier, price", [("Basic", 9.99), ("Premium", 19.99), ("Ultra", 29.99), ("basic", 0.0), ("Basic ", 0.0), (None, 0.0), ("Trial", 0.0)]
)
def test_tier_price_is_exact_text(spark, tier, price):
    assert one(spark, tier_price(F.col("v")), tier) == price


def test_priced_total_rounds_half_up(spark):
    df = spark.createDataFrame([(3, "Premium"), (1999999, "Ultra"), (7, "Basic")], "n long, t string")
    got = [r["x"] for r in df.select(priced_total("n", "t").alias("x")).collect()]
    assert got == [59.97, 59979970.01, 69.93]


def test_day_and_lag_do_not_depend_on_the_session_time_zone(spark):
    import datetime as dt

    from tiervault.functions import hours_since_day_start, utc_day

    instant = dt.datetime(2026, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(instant, dt.date(2026, 1, 1))], "ts timestamp, d date")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = df.select(utc_day("ts").alias("day"), hours_since_day_start("ts", "d").alias("lag")).first()
            results.append((row["day"], row["lag"]))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results == [(dt.date(2026, 1, 1), 23.5)] * 3


def test_only_standard_json_is_an_object(spark):
    lines = spark.createDataFrame([("{'event_id': 1}",), ('{"a": NaN}',), ('{"a": 1}',)], "line string")
    assert [r["kind"] for r in with_line_kind(lines).collect()] == ["malformed", "malformed", "object"]


def test_typed_values_fit_or_are_null(spark):
    line = '{"whole": 7, "wide": 92233720368547758080, "part": 1.5, "yes": true, "text": "7", "none": null, "list": [1]}'
    obj = with_line_object(spark.createDataFrame([(line,)], "line string"))
    fields = ["whole", "wide", "part", "yes", "text", "none", "list"]

    def typed(kind):
        return list(obj.select(*[typed_value(F.col("line_object")[f], kind).alias(f) for f in fields]).first())

    assert typed("bigint") == [7, None, None, None, None, None, None]
    assert typed("double") == [7.0, 92233720368547758080.0, 1.5, None, None, None, None]
    assert typed("boolean") == [None, None, None, True, None, None, None]
    assert typed("string") == ["7", "92233720368547758080", "1.5", "true", "7", None, "[1]"]


def test_flat_lines_skip_the_bracket_count(spark):
    """Taking the strings out of a line costs more than parsing it, so it happens only where brackets are nested."""
    parsed = with_line_object(spark.range(1).select(F.concat(F.lit('{"a": '), F.col("id"), F.lit("}")).alias("line")))
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_replace" in plan and "regexp_replace" not in plan.split(" ELSE ")[0]
    assert not any("regexp_replace" in below for below in plan.split("\n")[1:])
