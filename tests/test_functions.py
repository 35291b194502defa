"""Table-driven tests for column expressions."""

from datetime import date, datetime

from pyspark.sql.functions import col

from storetrail.functions.numbers import floor_div, max_by_weight
from storetrail.functions.ranges import range_text
from storetrail.functions.requests import (
    caller_host,
    client_software,
    dataset,
    object_path,
    query_parameter,
)
from storetrail.functions.text import slug
from storetrail.functions.times import hour_of_week, hour_start, parse_instant, utc_date
from tests.builders import make_df, record, requests
from tests.comparison import assert_rows


def assert_cases(spark, column_fn, cases, input_type="string"):
    """Assert that ``column_fn`` produces the expected value or tuple of values for each input in ``cases``."""
    columns = column_fn(col("given"))
    is_tuple = isinstance(columns, tuple)
    result_df = make_df(spark, f"given {input_type}", zip(cases)).select(
        "given", *(columns if is_tuple else [columns])
    )
    assert_rows(
        result_df,
        [
            (value, *expected) if is_tuple else (value, expected)
            for value, expected in cases.items()
        ],
    )


def test_range_bounds_are_empty_without_closed_range_and_propagate_nulls(spark):
    cases = {
        "bytes=0-99": ("0", "99"),
        "bytes=0-1,5-9": ("0", "1"),
        "x bytes=007-8": ("007", "8"),
        "bytes=100-": ("", ""),
        "bytes=-500": ("", ""),
        "Bytes=1-2": ("", ""),
        "": ("", ""),
        None: (None, None),
    }
    assert_cases(spark, range_text, cases)


def test_range_bytes_is_set_only_for_valid_ranges(spark):
    sizes = {
        "bytes=5-5": 1,
        "bytes=9-3": None,
        f"bytes=0-{10**15 - 1}": 10**15,
        f"bytes=0-{10**15}": None,
    }
    sizes[f"bytes=0-{10**19}"] = None
    requests_df = requests(spark, [record(download_range=text) for text in sizes])
    assert_rows(requests_df.select("download_range", "range_bytes"), sizes.items())


def test_caller_host_strips_only_trailing_port(spark):
    cases = {
        "10.0.0.1:443": "10.0.0.1",
        "10.0.0.1": "10.0.0.1",
        "[2001:db8::1]:80": "[2001:db8::1]",
        "[2001:db8::1]": "[2001:db8::1]",
        "10.0.0.1:": "10.0.0.1:",
        "443": "443",
        None: None,
    }
    assert_cases(spark, caller_host, cases)


def test_object_path_preserves_encoding_and_excludes_query_string(spark):
    cases = {
        "https://host/a/b%20c?x=/y?z": "/a/b%20c",
        "http://host//ü": "//ü",
        "https://host/": "/",
        "https://host": None,
        "https://host?x=/y": None,
        "/a//b/c": None,
        None: None,
    }
    assert_cases(spark, object_path, cases)


def test_dataset_requires_container_and_directory(spark):
    assert_cases(
        spark,
        dataset,
        {
            "/a/b/c/d": "/a/b",
            "/a/b/": "/a/b",
            "/a/b": None,
            "/a//c/d": None,
            None: None,
        },
    )


def test_query_parameter_returns_first_exact_name_match(spark):
    cases = {
        "u?sp=r&sp=w": "r",
        "u?a=1&sp=": "",
        "u?asp=r": None,
        "u/sp=r": None,
        "u&sp=r?a=1": None,
    }
    assert_cases(spark, lambda uri: query_parameter(uri, "sp"), cases)


def test_client_software_parses_first_user_agent_token(spark):
    cases = {
        "  Kit/1.0/B (x/y)": ("kit", "1.0/B"),
        "ÉMILE": ("Émile", None),
        "/3": (None, "3"),
        " ": (None, None),
    }
    assert_cases(spark, client_software, cases)


def test_slug_does_not_trim_or_collapse_spaces(spark):
    assert_cases(
        spark,
        slug,
        {"Acme Retail  Ltd": "acme-retail--ltd", " ÉNERGIE": "-Énergie", None: None},
    )


def test_parse_instant_requires_time_zone_and_truncates_to_microseconds(spark):
    invalid_inputs = (
        "2025-01-01T10:00:00",
        "2025-01-01",
        "T10:00",
        "2025-02-30T10:00:00Z",
        "now",
        "",
        None,
    )
    cases = {
        "2025-01-01T10:59:59.9999999Z": datetime(2025, 1, 1, 10, 59, 59, 999_999),
        "2025-01-01T01:30:00+02:00": datetime(2024, 12, 31, 23, 30),
        **dict.fromkeys(invalid_inputs),
    }
    assert_cases(spark, parse_instant, cases)


def test_date_functions_use_utc_regardless_of_session_time_zone(spark):
    cases = {
        datetime(2024, 12, 16, 0, 20): (date(2024, 12, 16), datetime(2024, 12, 16), 0),
        datetime(2024, 12, 22, 23, 59): (
            date(2024, 12, 22),
            datetime(2024, 12, 22, 23),
            167,
        ),
        datetime(1969, 12, 31, 23, 59): (
            date(1969, 12, 31),
            datetime(1969, 12, 31, 23),
            71,
        ),
    }
    assert_cases(
        spark,
        lambda ts: (utc_date(ts), hour_start(ts), hour_of_week(ts)),
        cases,
        "timestamp",
    )


def test_floor_div_is_exact_and_rounds_down(spark):
    cases = {number: number // 10 for number in (19, 0, -1, -10, -11, 2**62 + 9)}
    assert_cases(spark, lambda number: floor_div(number, 10), cases, "bigint")


def test_max_by_weight_skips_nulls_and_breaks_ties_by_value(spark):
    df = make_df(
        spark,
        "key int, name string, weight int",
        [(1, None, 9), (1, "b", 5), (1, "a", 5), (2, None, 1)],
    )
    assert_rows(
        df.groupBy("key").agg(max_by_weight("name", "weight")), [(1, "a"), (2, None)]
    )
