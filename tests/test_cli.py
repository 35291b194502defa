"""End-to-end CLI tests, from raw files to reports. The malformed log line is synthetic."""

import pytest

from storetrail import cli
from storetrail.plans import all_plans
from tests.builders import append_lines, log_line, log_path
from tests.comparison import assert_rows


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns its stdout."""
    monkeypatch.setattr(cli, "get_session", lambda *_: spark)

    def run_command(*args: str) -> str:
        cli.main(args)
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def tree(raw) -> str:
    callers = ("10.0.0.1:1", "10.0.0.1:2", "10.0.0.2:1")
    lines = [
        log_line(f"id-{index}", callerIpAddress=caller)
        for index, caller in enumerate(callers)
    ]
    append_lines(raw, {log_path(): lines, log_path(category="write"): ["cut{"]})
    return raw


def test_plans_command_lists_all_plans_with_descriptions(run):
    descriptions = dict(line.split(maxsplit=1) for line in run("plans").splitlines())
    assert list(descriptions) == list(all_plans())


def test_previews_loads_queries_and_reconciles_share(run, tree, target):
    assert "rangeStart: string" in run("preview", tree, "acme")
    run("load", tree, "acme", *target, "--categories", "read")
    assert "3 rows" in run(
        "sql", *target, f"SELECT count(*) || ' rows' FROM {target[1]}"
    )
    assert "|NULL|NULL|NULL|NULL|1|0|1|0|" in run(
        "reconcile", tree, "acme", *target
    ).replace(" ", "")


def test_decodes_raw_files_and_runs_reports(spark, run, tree, tmp_path):
    run("decode", tree, f"{tmp_path}/data")
    run(
        "run",
        "top_callers",
        f"{tmp_path}/data",
        "--set",
        "count=1",
        "--save",
        f"{tmp_path}/top",
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/top").select("caller_host", "requests"),
        [("10.0.0.1", 2)],
    )
    assert "lake" in run(
        "follow",
        "hourly-traffic",
        f"{tmp_path}/data/access_records.parquet",
        f"{tmp_path}/job",
    )


def test_archives_raw_files_and_reports_schema(run, tree, tmp_path):
    run("archive", tree, f"{tmp_path}/data")
    assert "callerIpAddress" in run("run", "raw_schema_report", f"{tmp_path}/data")


def test_merge_keeps_last_record_per_key_within_file(spark, run, tree, target):
    append_lines(tree, {log_path(): [log_line("id-0", uri="revised")]})
    run("merge", tree, "acme", *target)
    merged_df = spark.table(target[1]).select("correlationId", "uri")
    assert_rows(merged_df, [("id-0", "revised"), ("id-1", None), ("id-2", None)])


def test_invalid_arguments_exit_with_usage_message(run, capsys):
    for command in (
        "run no_such_plan data",
        "load raw",
        "run top_callers data --set count",
    ):
        with pytest.raises(SystemExit):
            run(*command.split())
        assert "usage:" in capsys.readouterr().err


def test_validation_failures_exit_with_error_message(run, capsys, tree, target):
    error_cases = {
        "no folder of raw logs": ["load", tree, "amce", *target],
        "takes: count": ["run", "top_callers", tree, "--set", "n=1"],
    }
    for message, args in error_cases.items():
        with pytest.raises(SystemExit, match="1"):
            run(*args)
        assert message in capsys.readouterr().err
