"""Tests for the CLI and the job listings in the help text and README."""

from datetime import timedelta
from pathlib import Path

import pytest

from gridloom.catalog import JOBS
from gridloom.cli import build_parser, run
from gridloom.functions.times import utc_now
from tests.support import rows
from tests.support.tables import values


def test_help_lists_all_jobs():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_readme_lists_all_jobs():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


def test_run_time_defaults_to_now():
    args = build_parser().parse_args(
        "full_warehouse_run --input in --output out".split()
    )
    assert abs(utc_now() - args.run_time) < timedelta(minutes=1)


def test_options_are_passed_to_job(spark, inputs, tmp_path):
    inputs.write(
        market_documents=[rows.document(1, rows.hourly_xml("2024-01-01T23:00Z", 1, 2))]
    )
    command = f"historical_backfill --input {inputs.path} --output {tmp_path}/out --result {tmp_path}/result"
    run(
        spark,
        build_parser().parse_args(
            f"{command} --period day --dates 2024-01-02..2024-01-09".split()
        ),
    )
    assert values(spark.read.parquet(f"{tmp_path}/result"), "quantity") == [2]
    assert list(tmp_path.glob("out/staging_market_history/*/of_day=2024-01-02"))


def test_streaming_job_prints_result(spark, inputs, tmp_path, capsys):
    inputs.write(energy_readings=[rows.reading(4711, "2024-01-01", 1)])
    command = f"stream_reading_ingest --input {inputs.path} --output {tmp_path}/out --files-per-batch 1"
    run(spark, build_parser().parse_args(command.split()))
    assert "4711" in capsys.readouterr().out


@pytest.mark.parametrize("options", ["", "--output out --dates 2024-02-01..2024-01-01"])
def test_rejects_missing_output_or_reversed_date_range(options):
    with pytest.raises(SystemExit):
        build_parser().parse_args(f"fact_merge_run --input in {options}".split())
