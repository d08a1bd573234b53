"""Edge-case tests for the shared column expressions."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from muster.functions import times
from muster.functions.line_format import field, line, series
from muster.functions.text import contains, like, name_key
from muster.functions.update_codes import compliance_status


@pytest.fixture
def evaluate(spark):
    return lambda expression: spark.range(1).select(expression).first()[0]


def test_name_key_only_lowercases_and_trims_trailing_spaces(evaluate):
    assert evaluate(name_key(F.lit(" BÜRO É\t  "))) == " büro é\t"


@pytest.mark.parametrize(
    ("text", "pattern", "matches"),
    [
        ("Ä\nB", "ä_b", True),
        ("a\\xb", "a\\_b", True),
        ("a\\", "a\\", True),
        ("ab ", "ab", False),
    ],
)
def test_like_matches_full_string_and_treats_backslash_as_literal(
    evaluate, text, pattern, matches
):
    assert evaluate(like(F.lit(text), pattern)) is matches


def test_contains_treats_wildcards_as_literals(evaluate):
    assert evaluate(contains(F.lit("abc"), "a_c")) is False


@pytest.mark.parametrize(
    ("mask", "expected"),
    [
        (None, "Compliant"),
        (1, "Compliant"),
        (0, "In Progress"),
        (1 | 4096, "In Progress"),
        (1 | 2, "State Unknown"),
        (2 | 512, "Failed"),
    ],
)
def test_maps_state_mask_to_compliance_status(evaluate, mask, expected):
    assert evaluate(compliance_status(F.lit(mask).cast("long"))) == expected


@pytest.mark.parametrize("hour", [datetime(2024, 3, 10, 2), datetime(1969, 12, 31, 23)])
def test_time_bucket_ignores_dst_and_handles_pre_epoch_timestamps(spark, hour):
    df = spark.range(1).withColumn(
        "at", times.timestamp_ntz_lit(hour + timedelta(minutes=59))
    )
    bucketed_df = df.withColumn("slot", times.time_bucket("at", times.HOUR))
    assert (
        bucketed_df.select(times.time_bucket_start("slot", times.HOUR)).first()[0]
        == hour
    )


def test_round_to_minute_rounds_half_up():
    assert times.round_to_minute(datetime(2024, 1, 1, 23, 59, 29, 999_999)).minute == 59
    assert times.round_to_minute(datetime(2024, 1, 1, 23, 59, 30)) == datetime(
        2024, 1, 2
    )


def test_line_escapes_separators_but_not_dollar_signs_or_backslashes(evaluate):
    series_key = series(F.lit("a,b=c"), {"t": F.lit("$1\\ x=\r\n")})
    assert (
        evaluate(line(series_key, field(F.lit("n"), F.lit(1))))
        == r"a\,b=c,t=$1\\ x\=\ \  n=1"
    )


def test_line_without_fields_is_null(evaluate):
    assert evaluate(line(series(F.lit("m")), field(F.lit("n"), F.lit(None)))) is None
