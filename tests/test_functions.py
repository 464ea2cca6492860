"""Test SQL expression helpers on hand-picked values. The malformed strings are synthetic."""

import json
import random
from datetime import date, datetime

import pytest

from deskpulse.functions import measures, payloads, times
from deskpulse.functions.sql import bucketize, is_one_of, literal


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression over the string column ``x`` maps each input to its expected value."""

    def assert_expression_results(expression: str, expected: dict) -> None:
        input_df = spark.createDataFrame([(text,) for text in expected], "x string")
        assert dict(input_df.selectExpr("x", expression).collect()) == expected

    return assert_expression_results


def evaluate_expressions(spark, *expressions: str) -> tuple:
    return tuple(spark.range(1).selectExpr(*expressions).first())


def test_parse_export_time_accepts_exactly_one_format(check):
    invalid_inputs = [
        None,
        "",
        "2021-10-04 09:00:00 Z",
        "2021-10-04 09:00:00.900",
        "2021-10-04T09:00:00.900 Z",
        " 2021-10-04 09:00:00.900 Z",
        "2021-10-04 09:00:00.900 Z\n",
        "2021-02-29 09:00:00.900 Z",
        "2021-10-04 24:00:00.000 Z",
        "2021-10-04 23:59:60.000 Z",
        "0000-01-01 00:00:00.000 Z",
    ]
    valid_cases = {
        "2022-03-13 02:30:00.900 Z": datetime(2022, 3, 13, 2, 30, 0, 900_000)
    }
    check(
        times.parse_export_time("x"), {**valid_cases, **dict.fromkeys(invalid_inputs)}
    )


def test_parse_offset_time_requires_signed_offset(check):
    check(
        times.parse_offset_time("x"),
        {
            "2022-01-01T01:00:00+02": datetime(2021, 12, 31, 23),
            "2022-01-01T01:00:00-0130": datetime(2022, 1, 1, 2, 30),
            "2022-03-13T04:30:00+02:00": datetime(2022, 3, 13, 2, 30),
            "2022-01-01T01:00:00Z": None,
            "2022-01-01T01:00:00": None,
            "2022-02-30T01:00:00+02": None,
        },
    )


def test_durations_count_time_unit_boundaries_crossed(spark):
    def to_literals(start: str, end: str) -> tuple[str, str]:
        return literal(datetime.fromisoformat(start)), literal(
            datetime.fromisoformat(end)
        )

    assert evaluate_expressions(
        spark,
        times.seconds_between(
            *to_literals("2021-10-04 09:00:00.9", "2021-10-04 09:05:00.1")
        ),
        times.minutes_between(
            *to_literals("2021-10-04 09:00:59", "2021-10-04 09:01:01")
        ),
        times.minutes_between(
            *to_literals("2021-10-04 09:00:30", "2021-10-04 09:00:10")
        ),
        times.seconds_between(
            *to_literals("1969-12-31 23:59:59.9", "1970-01-01 00:00:00.1")
        ),
        times.minutes_between(*to_literals("2022-03-13 01:30", "2022-03-13 02:30")),
    ) == (300, 1, 0, 1, 60)


def test_iso_calendar_at_year_boundary(spark):
    sunday = literal(datetime(2022, 1, 2, 23, 59))
    extractors = (
        times.day_name,
        times.iso_weekday,
        times.iso_year,
        times.iso_week,
        times.week_start,
    )
    assert evaluate_expressions(
        spark, *(extract(sunday) for extract in extractors)
    ) == ("Sunday", 7, 2021, 52, date(2021, 12, 27))


def test_only_standard_json_is_well_formed(check):
    well_formed = [
        None,
        "null",
        " 1e3 ",
        '""',
        "[]",
        '{"a": 1, "a": 2}',
        '\n{"a": [{"b": "\\u00e9"}]}\t',
    ]
    malformed = [
        "",
        " ",
        "{'a': 1}",
        '{"a": 1',
        '{"a": 1}}',
        '{"a": 1} x',
        '{"a": 1},{"a": 2}',
        '{"a": 1,}',
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "\t"}',
        '{"a": "\\q"}',
        "[1]]",
        '{"id":"7"}],"x":[1',
        '{"id":"7"}],"closed":true} junk',
        '1],"items":[2',
        '[1],"closed":true}',
        "None",
    ]
    check(
        payloads.is_malformed_json("x"),
        {**dict.fromkeys(well_formed, False), **dict.fromkeys(malformed, True)},
    )


def test_json_parsing_matches_strict_parser_on_fuzzed_input(check):
    def try_parse_json(text: str):
        try:
            return json.loads(text)
        except ValueError:
            return ValueError

    rng = random.Random(5)
    fragments = [
        *'{}[],:" \\',
        "1",
        "null",
        '"id"',
        '{"id":"7"}',
        '],"x":[',
        '],"closed":true}',
        ',"closed":true}',
    ]
    texts = set()
    for _ in range(5_000):
        text = rng.choice(
            ['{"id": "7", "more": [1, {"a": "]"}]}', '[{"id": "7"}]', '{"id": "7"}', ""]
        )
        for _ in range(rng.randint(1, 3)):
            position = rng.choice([len(text), rng.randint(0, len(text))])
            text = (
                text[:position]
                + rng.choice(fragments)
                + text[position + rng.randint(0, 1) :]
            )
        texts.add(text)
    parsed_values = {text: try_parse_json(text) for text in texts}
    check(
        payloads.is_malformed_json("x"),
        {text: value is ValueError for text, value in parsed_values.items()},
    )
    expected_id_matches = {
        text: isinstance(value, dict) and value.get("id") == "7"
        for text, value in parsed_values.items()
    }
    check(f"({payloads.person('x')}).id <=> '7'", expected_id_matches)


def test_fields_are_not_extracted_from_double_encoded_json(check):
    expected_ids = {
        '{"teammate": {"id": 7}}': "7",
        json.dumps({"teammate": '{"id": "7"}'}): None,
    }
    expected_ids |= dict.fromkeys(
        [
            '{"teammate": {"id": null}}',
            '{"teammate": [{"id": 7}]}',
            '{"teammate": {"id": 7}} x',
        ]
    )
    check(payloads.extract_teammate_id("x", payloads.parse_rating("x")), expected_ids)
    check(
        payloads.tag_names("x"),
        {
            json.dumps(['{"name": "a"}', {"name": "b"}, {"name": None}]): [
                None,
                "b",
                None,
            ]
        },
    )


def test_person_parses_equivalent_json_representations_consistently(check):
    check(
        f"({payloads.person('x')}).id",
        {
            '{"type": "admin", "id": "7"}': "7",
            '{"id":7,"type":"admin","team":{"id":"8"}}': "7",
            '{"type": "admin", "\\u0069d": "\\u0037"}': "7",
            '{"type": "admin", "id": ""}': "",
            '{"type": "admin", "id": "7"} x': None,
            '{"id": "7", "type": "adm': None,
            '{"ID": "7"}': None,
            '[{"id": "7"}]': None,
        },
    )


def test_extract_tag_names_preserves_order_duplicates_and_nulls(check):
    check(
        payloads.tag_names("x"),
        {
            None: None,
            "null": None,
            "[]": [],
            '[{"name": "b"}, {"x": 1}, {"name": "b"}]': ["b", None, "b"],
            '["a", null, 3, {"name": 4}, [{"name": "c"}]]': [
                None,
                None,
                None,
                "4",
                None,
            ],
            '{"name": "a"}': None,
        },
    )


def test_nearest_int_rounds_half_away_from_zero(check):
    expected = {
        "4": 4,
        "4.0": 4,
        "4.5": 5,
        "2.5": 3,
        "-0.5": -1,
        "2.49": 2,
        "0.5e1": 5,
        "1e-99": 0,
    }
    check(
        payloads.nearest_int("x"),
        {**expected, **dict.fromkeys(["", "x", "true", "NaN", "3e9", "1e999", None])},
    )


def test_extract_dict_text_field_requires_non_empty_single_quoted_value(check):
    check(
        payloads.extract_dict_text_field("x", "id"),
        {
            "{'type': 'admin', 'id':\n'7'}": "7",
            "{'id': '', 'team': {'id':'8'}}": "8",
            "{'type': 'nobody', 'id': None}": None,
            "{'id': 7}": None,
            '{"id": "7"}': None,
        },
    )


def test_ratio_and_percent_round_half_away_from_zero(spark):
    quotients = (
        measures.ratio("829", "200", 2),
        measures.ratio("-201", "200", 2),
        measures.percent("1", "16", 1),
    )
    assert evaluate_expressions(spark, *quotients, measures.percent("1", "0")) == (
        4.15,
        -1.01,
        6.3,
        None,
    )


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1.0, 2), (2.0, 4), (9.0, None), (None, 0)], 1.0),
        ([(0.1, 1), (0.1, 2), (0.1, 3), (7.0, None)], None),
        ([(1.0, 1)], None),
        ([], None),
    ],
)
def test_correlation_is_null_when_undefined(spark, pairs, expected):
    df = spark.createDataFrame(pairs, "x double, y int")
    assert df.selectExpr(measures.correlation("x", "y", 3)).first()[0] == expected


def test_literals_round_trip(spark):
    values = (
        "it's",
        "back\\slash\\",
        "${spark.master}",
        "a\nb -- c",
        "😀",
        0.1,
        -3,
        True,
        date(2021, 1, 2),
        None,
    )
    assert evaluate_expressions(spark, *map(literal, values)) == values


def test_bucketize_and_is_one_of_edge_cases(spark):
    bucket_exprs = (
        bucketize(value, {"low": 50, "mid": 70}, "good")
        for value in ("49.9", "50", "70", "NULL")
    )
    assert evaluate_expressions(spark, *bucket_exprs, is_one_of("1", [])) == (
        "low",
        "mid",
        "good",
        None,
        False,
    )
