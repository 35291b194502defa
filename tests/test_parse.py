"""Tests for parsing raw lines into log rows. The malformed lines are synthetic."""

import json
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from storetrail.functions.documents import (
    unwrap_envelope,
    unwrap_untyped_envelope,
    parse_envelope,
    parse_untyped_envelope,
)
from storetrail.ingest.parse import RAW_SCHEMA, parse_log_rows
from storetrail.ingest.quarantine import validate_lines
from storetrail.sources.log_table import LOG_COLUMNS, LOG_SCHEMA
from tests.builders import make_df, log_line
from tests.comparison import assert_rows


def lines(spark, texts, category="read"):
    rows = [("f", category, text) for text in texts]
    return make_df(spark, "file_path string, category string, line_text string", rows)


def test_complete_line_populates_all_columns(spark):
    properties = {
        "clientRequestId": "call",
        "conditionsUsed": "If-Match=a",
        "downloadRange": "bytes=10-19",
        "etag": '"v1"',
        "responseBodySize": 10,
        "serverLatencyMs": "4",
        "userAgentHeader": " kit/1 ü ",
        "unknown": {"nested": [1]},
    }
    time = "2025-01-01T01:02:03.1234567+02:00"
    fields = {
        "callerIpAddress": "10.0.0.1:9",
        "durationMs": 7,
        "operationVersion": "2023-11-03",
        "protocol": "HTTPS",
    }
    text = log_line(
        "id",
        time,
        **fields,
        properties=properties,
        statusCode=206,
        statusText="Success",
        uri="u",
        extra=1,
    )
    parsed_df = parse_log_rows(lines(spark, [text]))
    assert (
        parsed_df.schema.simpleString() == StructType.fromDDL(LOG_SCHEMA).simpleString()
    )
    logged = (
        time,
        "10.0.0.1:9",
        "id",
        7,
        "ReadFile",
        "2023-11-03",
        "call",
        "If-Match=a",
        "bytes=10-19",
        '"v1"',
        10,
        4,
    )
    derived = (datetime(2024, 12, 31, 23, 2, 3, 123456), "10", "19", 2024, 12, 31, 23)
    assert_rows(
        parsed_df, [(*logged, " kit/1 ü ", "HTTPS", 206, "Success", "u", *derived)]
    )


def test_inapplicable_fields_are_null_for_writes_and_deletes(spark):
    text = log_line(
        "id",
        properties={
            "conditionsUsed": "c",
            "downloadRange": "bytes=0-1",
            "responseBodySize": 2,
        },
    )
    expected_by_category = {
        "read": ("c", "bytes=0-1", 2, "0"),
        "write": ("c", None, None, None),
        "delete": (None,) * 4,
    }
    for category, expected in expected_by_category.items():
        parsed_df = parse_log_rows(lines(spark, [text], category))
        assert_rows(
            parsed_df.select(
                "conditionsUsed", "downloadRange", "responseBodySize", "rangeStart"
            ),
            [expected],
        )


def test_line_that_is_not_a_single_json_object_yields_null_row(spark):
    valid = log_line("id", properties={"etag": "v1"}, statusCode=200)
    malformed = [valid[:length] for length in range(1, len(valid))]
    malformed += [
        valid + valid,
        valid + "}",
        valid + " x",
        f"[{valid}]",
        valid.replace('"', "'"),
        "null",
        "7",
        '"text"',
    ]
    malformed += [f'{valid},"more":1', f"{valid},{valid}", f"{valid},null"]
    malformed += [
        valid + suffix
        for suffix in ('],"x":[1', '],"sealed":true} junk', "]}", f'],"body":[{valid}')
    ]
    malformed += ['{"uri":"u","durationMs":NaN}', '{"uri":"u",}']
    assert_rows(
        parse_log_rows(lines(spark, malformed)),
        [(None,) * len(LOG_COLUMNS)] * len(malformed),
    )


@settings(database=None, deadline=None, max_examples=5)
@given(draw=st.randoms(use_true_random=True))
def test_typed_and_untyped_parsers_accept_same_objects_as_strict_parser(spark, draw):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    def corrupt_line(text):
        fragments = [
            *'{}[],:"\\ 1',
            "",
            '],"x":[',
            '],"y":true}',
            ',"z":',
            "null",
            "{}",
        ]
        for fragment in draw.sample(fragments, draw.randrange(4)):
            position = draw.choice([0, len(text), draw.randrange(len(text))])
            text = text[:position] + fragment + text[position + draw.randrange(2) :]
        return text

    texts = [
        corrupt_line(
            log_line("a", properties=draw.choice([{"etag": "v"}, "flat", [1]]))
        )
        for _ in range(2000)
    ]
    typed = unwrap_envelope(parse_envelope("line_text", RAW_SCHEMA))
    untyped = unwrap_untyped_envelope(parse_untyped_envelope("line_text"))
    result_df = lines(spark, texts).select(
        "line_text", typed.isNotNull(), untyped.isNotNull()
    )
    assert_rows(
        result_df,
        [(text, is_json_object(text), is_json_object(text)) for text in texts],
    )


def test_drops_blank_lines_and_keeps_duplicates(spark):
    parsed_df = parse_log_rows(
        lines(spark, ["", " \t\r", log_line("a"), log_line("a"), f" {log_line('b')}\r"])
    )
    assert_rows(parsed_df.select("correlationId"), [("a",), ("a",), ("b",)])


def test_invalid_number_nulls_only_its_own_field(spark):
    valid = {"7": 7, '"007"': 7, "-2": -2, "2.0": 2, str(2**63 - 1): 2**63 - 1}
    invalid = (
        '"-2"',
        '" 7"',
        '"2.0"',
        '""',
        '"Unknown"',
        "1.5",
        "true",
        "[7]",
        "{}",
        "null",
        str(2**63),
    )
    cases = {**valid, **dict.fromkeys(invalid)}
    texts = [
        f'{{"statusCode":{literal},"durationMs":{index}}}'
        for index, literal in enumerate(cases)
    ]
    assert_rows(
        parse_log_rows(lines(spark, texts)).select("durationMs", "statusCode"),
        enumerate(cases.values()),
    )


def test_non_object_properties_do_not_affect_other_fields(spark):
    parsed_df = parse_log_rows(
        lines(
            spark,
            [
                log_line("a", properties=value, uri="u")
                for value in ("flat", [1], 3, None)
            ],
        )
    )
    assert_rows(
        parsed_df.select("correlationId", "etag", "uri"), [("a", None, "u")] * 4
    )


def test_verdict_reports_first_validation_failure(spark):
    verdicts = {
        '{"time":': "not_json",
        "{}": "bad_time",
        log_line("a", "yesterday", statusCode="Unknown"): "bad_time",
        log_line("b", statusCode="Unknown"): "bad_number",
        log_line("c", properties={"responseBodySize": 1.5}): "bad_number",
    }
    validated_df = validate_lines(
        lines(spark, [*verdicts, log_line("d", statusCode=None, extra=1)])
    )
    assert_rows(
        validated_df.select("line_text", "verdict"),
        [*verdicts.items(), (None, "accepted")],
    )


def test_invalid_value_in_inapplicable_field_passes_validation(spark):
    validated_df = validate_lines(
        lines(spark, [log_line("a", properties={"responseBodySize": "big"})], "write")
    )
    assert_rows(validated_df.select("verdict"), [("accepted",)])
