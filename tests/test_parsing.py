"""Tests for parsing raw lines into typed fields. The malformed lines are synthetic."""

import pytest

from edgetally.operators import parsing
from edgetally.operators.parsing import CORRUPT, KEPT, NO_REGION
from edgetally.schemas import LOG_FIELDS, NUMERIC_FIELDS
from tests.comparison import physical_plan, rows
from tests.samples import make_dataframe

CSV_LINE = "2024-06-01T12:00:00Z,10.0.0.1,GET,/a,200,100,10,HIT,a,id"

JSON_OUTCOMES = {
    '{"status":200,"edge_region":"a"}': KEPT,
    ' { "edge_region" : "a" , "dt":"1999-01-01", "more":{"status":"x"} } ': KEPT,
    '{"edge_region":"","status":null,"bytes":9223372036854775807}': KEPT,
    '{"status":200}': NO_REGION,
    '{"edge_region":null}': NO_REGION,
    '{"EDGE_REGION":"a"}': NO_REGION,
    '{"edge_region":"a","status":"200"}': CORRUPT,
    '{"edge_region":"a","bytes":1.0}': CORRUPT,
    '{"edge_region":"a","bytes":9223372036854775808}': CORRUPT,
    '{"edge_region":"a","time_taken_ms":2147483648}': CORRUPT,
    '{"edge_region":"a","status":': CORRUPT,
    '{"edge_region":"a"}{"edge_region":"b"}': CORRUPT,
    '{"edge_region":"a"},{"edge_region":"b"}': CORRUPT,
    '{"edge_region":"a"} trailing': CORRUPT,
    '[{"edge_region":"a"}]': CORRUPT,
    '{"edge_region":"a"}],"x":[1': CORRUPT,
    '],"objects":[{"edge_region":"a"}': CORRUPT,
    '{"edge_region":"a"}],"closed":true} trailing junk': CORRUPT,
    "{'edge_region':'a'}": CORRUPT,
    "[" * 5000: CORRUPT,
    "null": CORRUPT,
    "not json": CORRUPT,
    "\t": CORRUPT,
}

CSV_OUTCOMES = {
    CSV_LINE: KEPT,
    CSV_LINE.replace("/a", '"' + "," * 30_000 + '"'): KEPT,
    CSV_LINE.replace("/a", '/a"b'): KEPT,
    CSV_LINE.replace("/a", '"/a"b"'): KEPT,
    CSV_LINE.replace("/a", '"/a,b" '): KEPT,
    CSV_LINE.replace(",200,", ',"+200",'): KEPT,
    CSV_LINE.replace(",a,", ",,"): NO_REGION,
    CSV_LINE.replace(",a,", ',"",'): NO_REGION,
    CSV_LINE + ",more": CORRUPT,
    CSV_LINE.rpartition(",")[0]: CORRUPT,
    CSV_LINE.replace(",200,", ",-,"): CORRUPT,
    CSV_LINE.replace(",100,", ",1.5,"): CORRUPT,
    CSV_LINE.replace(",200,", ",2147483648,"): CORRUPT,
    CSV_LINE.replace("/a", '"/a'): CORRUPT,
    ",".join(LOG_FIELDS): CORRUPT,
    "," * 30_000: CORRUPT,
}


def lines(spark, raw_lines):
    return make_dataframe(spark, [(line,) for line in raw_lines], "line string")


@pytest.mark.parametrize("fields", [LOG_FIELDS, ("uri",), ()])
@pytest.mark.parametrize(
    ("parse", "outcomes"),
    [
        (parsing.parse_json_lines, JSON_OUTCOMES),
        (parsing.parse_csv_lines, CSV_OUTCOMES),
    ],
)
def test_outcomes_are_independent_of_selected_fields(spark, parse, outcomes, fields):
    parsed_df = parse(lines(spark, [*outcomes, "", "   "]), fields)
    assert dict(rows(parsed_df, "line", "outcome")) == outcomes


@pytest.mark.parametrize("read", [parsing.parse_csv_lines, parsing.split_csv_lines])
def test_csv_parsing_is_independent_of_line_length(spark, read):
    padded_lines = [line.replace(",GET,", f",{'x' * 30_000},") for line in CSV_OUTCOMES]
    original_rows, padded_rows = (
        rows(read(lines(spark, raw_lines)).drop("line", "method"))
        for raw_lines in (CSV_OUTCOMES, padded_lines)
    )
    assert original_rows == padded_rows


def test_corrupt_lines_have_null_fields_and_are_counted(spark):
    parsed_df = parsing.parse_json_lines(lines(spark, JSON_OUTCOMES))
    corrupt_count = list(JSON_OUTCOMES.values()).count(CORRUPT)
    assert (
        rows(parsed_df.filter(parsed_df.outcome == CORRUPT), *LOG_FIELDS)
        == [(None,) * 10] * corrupt_count
    )
    assert rows(parsing.count_corrupt(parsed_df)) == [(corrupt_count,)]
    assert parsing.drop_corrupt(parsed_df).count() == len(JSON_OUTCOMES) - corrupt_count


def test_json_parser_unescapes_strings_and_casts_numbers_in_string_fields(spark):
    parsed_df = parsing.parse_json_lines(
        lines(spark, [r'{"timestamp":1717243200,"uri":"\/caf\u00e9 \"x\""}'])
    )
    assert rows(parsed_df, "timestamp", "uri") == [("1717243200", '/café "x"')]


def test_quoted_csv_fields_keep_commas_quotes_and_backslashes(spark):
    parsed_df = parsing.parse_csv_lines(
        lines(spark, [CSV_LINE.replace("/a", r'"/a,""b""\"')])
    )
    assert rows(parsed_df, "uri", "status") == [('/a,"b"\\', 200)]


def test_filtering_on_outcome_does_not_reparse_lines(spark):
    raw_df = spark.range(3).selectExpr("cast(id as string) as line")
    plan = physical_plan(
        parsing.drop_corrupt(parsing.parse_json_lines(raw_df)).filter("status > 0")
    )
    assert plan.count("from_json") == 1


def test_recovery_coerces_mistyped_values_and_counts_lost_fields(spark):
    expected = {
        '{"status":"200","bytes":-1.9,"time_taken_ms":2147483647.9}': (
            200,
            -1,
            2147483647,
            0,
        ),
        '{"status":" +007 ","bytes":1e3,"time_taken_ms":null}': (7, 1000, None, 0),
        '{"status":"1.0","bytes":true,"time_taken_ms":{"ms":1}}': (None, None, None, 3),
        '{"status":2147483648,"bytes":9.223372036854775808e18}': (None, None, None, 2),
    }
    valid_or_unrecoverable = [
        '{"status":200}',
        '{"status":"200"',
        '[{"status":"200"}]',
        "",
    ]
    recovered_df = parsing.recover_mistyped_records(
        lines(spark, [*expected, *valid_or_unrecoverable])
    )
    assert {
        row[0]: row[1:]
        for row in rows(recovered_df, "line", *NUMERIC_FIELDS, "lost_fields")
    } == expected
