"""Tests for column expressions against known expected values."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from haulwatch.functions import (
    clock,
    floor_div,
    frames,
    geo,
    is_in_integers,
    plates,
    strict_json,
)
from tests.support.tables import create_dataframe, epoch_ms_to_datetime


@pytest.fixture(scope="module")
def evaluate(spark):
    def evaluate(expression, schema, rows):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return [
            value
            for (value,) in create_dataframe(spark, schema, rows)
            .select(expression)
            .collect()
        ]

    return evaluate


def test_floor_div_is_exact_across_64_bit_range(evaluate):
    values = [0, 999, 1000, -1, -1000, -1500, 2**63 - 1, -(2**63)]
    assert evaluate(floor_div("x", 1000), "x bigint", values) == [
        x // 1000 for x in values
    ]


def test_is_in_integers_handles_bigint_min_and_max(evaluate):
    predicate = is_in_integers("x", [-(2**63), 2**63 - 1])
    assert evaluate(predicate, "x bigint", [-(2**63), 0, 2**63 - 1]) == [
        True,
        False,
        True,
    ]


def test_haversine_at_equator_date_line_pole_and_antipodes(evaluate):
    km_per_degree = math.pi * 6371 / 180
    expected = {
        (45.0, 3.0, 45.0, 3.0): 0,
        (0.0, 0.0, 0.0, 1.0): km_per_degree,
        (0.0, 179.5, 0.0, -179.5): km_per_degree,
        (89.0, 0.0, 89.0, 180.0): 2 * km_per_degree,
        (-87.5, 0.0, 87.5, 180.0): 180 * km_per_degree,
    }
    schema = "a double, b double, c double, d double"
    distances = evaluate(
        geo.haversine_km(*"abcd"), schema, [*expected, (None, 0.0, 0.0, 0.0)]
    )
    assert distances == pytest.approx([*expected.values(), None])


def test_only_finite_in_range_coordinates_are_valid(evaluate):
    coordinates = [(90.0, -180.0), (90.1, 0.0), (math.nan, 0.0), (0.0, math.inf)]
    is_valid = evaluate(
        geo.is_valid_coordinate("lat", "lon"), "lat double, lon double", coordinates
    )
    assert is_valid == [True, False, False, False]


def test_map_tile_clamps_extreme_coordinates(evaluate):
    coordinates = [(90.0, -180.0), (-90.0, 180.0), (-0.1, 0.1)]
    tiles = evaluate(
        F.array(*geo.map_tile("lat", "lon", 4)), "lat double, lon double", coordinates
    )
    assert tiles == [[0, 0], [15, 15], [8, 8]]


def test_event_time_is_null_for_out_of_range_timestamps(evaluate):
    timestamps = [-1, 0, clock.TS_LIMIT - 1, clock.TS_LIMIT, 2**63 - 1]
    millis = evaluate(F.unix_millis(clock.event_time("ts")), "ts bigint", timestamps)
    assert millis == [None, 0, clock.TS_LIMIT - 1, None, None]


def test_utc_date_changes_at_utc_midnight(evaluate):
    instants = [
        epoch_ms_to_datetime(clock.DAY_MS - 1),
        epoch_ms_to_datetime(clock.DAY_MS),
    ]
    dates = evaluate(clock.utc_date("t"), "t timestamp", instants)
    assert dates == [date(1970, 1, 1), date(1970, 1, 2)]


def test_weeks_start_on_monday(evaluate):
    days = [date(2025, 3, 23), date(2025, 3, 24)]
    assert evaluate(clock.week_start("d"), "d date", days) == [
        date(2025, 3, 17),
        days[1],
    ]


def test_generated_plates_have_six_digits_regardless_of_id_length(evaluate):
    generated = evaluate(
        plates.generate_plate("id"), "id bigint", [0, 27, 12_345_678_901]
    )
    assert generated[:2] == ["AA000000A", "BB000027C"]
    assert generated[2][2:-1] == "123456"


def test_plate_validation_does_not_trim_or_normalize(evaluate):
    texts = ["AB123456C", "ab123456c", "AB123456C\n", " AB123456C", "AB１２３４５６C"]
    assert evaluate(plates.is_valid_plate("p"), "p string", texts) == [
        True,
        False,
        False,
        False,
        False,
    ]


def test_schema_id_is_unsigned_and_requires_valid_header(evaluate):
    payloads = [b"\0\0\0\1\7rest", b"\0\xff\xff\xff\xff", b"\0\0\0\1", b"\1\0\0\0\1"]
    ids = evaluate(frames.frame_schema_id("p"), "p binary", payloads)
    assert ids == [263, 2**32 - 1, None, None]


def test_json_must_be_exactly_one_object(spark):
    # The malformed inputs are synthetic test data.
    valid = ["{}", ' {"a": [1]}\r\n', '{"a": 1, "a": 2}']
    invalid = [
        "",
        "null",
        "[{}]",
        "{",
        "{} {}",
        "{},1",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
        None,
    ]
    input_df = create_dataframe(
        spark, "text string", [(text,) for text in valid + invalid]
    )
    parsed_df = strict_json.parse_json_object(input_df, "text", "value").where(
        F.isnotnull("value")
    )
    assert [row.text for row in parsed_df.select("text").collect()] == valid


def test_json_readers_require_matching_json_type(evaluate):
    value = F.parse_json("text")
    readers = strict_json.as_integer, strict_json.as_number, strict_json.as_text
    typed_values = F.struct(*(read(value) for read in readers))
    assert evaluate(
        typed_values, "text string", ["5", "5.0", "5e0", '"5"', "true"]
    ) == [
        (5, 5.0, None),
        (None, 5.0, None),
        (None, 5.0, None),
        (None, None, "5"),
        (None, None, None),
    ]
