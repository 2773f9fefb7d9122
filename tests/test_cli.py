import json
import os
import subprocess
import sys
from pathlib import Path

import pytest

import meterlake
from meterlake.cli import main, options
from meterlake.session import unique_name
from tests.plans.test_baselines import TABLES
from tests.support import write_tables

CUSTOM_JOB_ARGS = "--job tests.own_job:ORDERS"


@pytest.fixture
def source(tmp_path):
    return f"--source-folder {write_tables(tmp_path / 'source', **TABLES)}"


@pytest.fixture
def command(spark, tmp_path, monkeypatch, capsys):
    """Provide a CLI runner that uses the test session and a new warehouse and returns output."""
    monkeypatch.setattr(options, "build_session", lambda name, settings: spark)
    warehouse_args = (
        f"--warehouse {tmp_path}/warehouse --namespace {unique_name('test')}.billing"
    )

    def run_cli(line, code=0, on_warehouse=True):
        assert main(f"{line} {warehouse_args if on_warehouse else ''}".split()) == code
        captured = capsys.readouterr()
        return captured.err if code else captured.out

    return run_cli


def test_custom_job_lifecycle_with_failures_and_recovery(
    command, source, empty_dataset
):
    assert json.loads(command(f"setup {CUSTOM_JOB_ARGS}"))["table"] == "orders"
    assert (
        json.loads(command(f"run {CUSTOM_JOB_ARGS} {source} --run-id monday"))["loads"][
            0
        ]["filas"]
        == 2
    )
    command(
        f"refresh {CUSTOM_JOB_ARGS} --source-folder {empty_dataset} --run-id tuesday"
    )
    assert "not_empty of orders saw 0" in command(f"validate {CUSTOM_JOB_ARGS}", code=1)
    assert command("diff orders monday tuesday").count("removed") == 2
    command(f"replay orders monday {CUSTOM_JOB_ARGS}")
    command(f"validate {CUSTOM_JOB_ARGS}")

    assert "1 of 1 loads" in command(
        f"run {CUSTOM_JOB_ARGS} --source-folder {empty_dataset}/absent", code=1
    )
    assert "recent_failures" in command(f"validate {CUSTOM_JOB_ARGS}", code=1)
    command(f"validate {CUSTOM_JOB_ARGS} --now 2999-01-01T00:00")
    assert "|0.75" in command("report load_freshness")
    assert "closed 0" in command("close-stale")
    assert "hold 4" in command("compact-log --now 2999-01-01T00:00")
    command(f"edit orders --no-enabled --order 5 {CUSTOM_JOB_ARGS}")
    assert json.loads(command(f"run {CUSTOM_JOB_ARGS} {source}"))["total"] == 0
    assert "|true" in command(f"reseed {CUSTOM_JOB_ARGS}")
    assert len(command("superseded orders").splitlines()) == 3


def test_control_audit_accepts_supported_load_types(command):
    command("setup --job tests.own_job:NEW_ORDERS")
    assert "unsupported_type" not in command("report control_audit")


def test_adopt_imports_existing_control_table_and_log_only_once(
    command, awkward_dataset
):
    command(f"adopt --source-folder {awkward_dataset}")
    assert "already have rows" in command(
        f"adopt --source-folder {awkward_dataset}", code=1
    )
    source_report_cmd = f"report recent_attempts --source-folder {awkward_dataset}"
    assert command("report recent_attempts") == command(
        source_report_cmd, on_warehouse=False
    )


def test_jobs_and_reports_run_on_source_mirror(command, source):
    assert (
        json.loads(command(f"run --job source_mirror {source} --parallel 10"))[
            "exitosas"
        ]
        == 10
    )
    assert (
        json.loads(command(f"run {CUSTOM_JOB_ARGS} --source-mirror"))["loads"][0][
            "filas"
        ]
        == 2
    )
    assert "3.333333" in command("report baseline_comparison")


def test_backfill_merge_and_stream_populate_target_tables(command, source, tmp_path):
    inbox = tmp_path / "inbox" / "reviews"
    inbox.mkdir(parents=True)
    (inbox / "first.parquet").write_bytes(
        (tmp_path / "source" / "reviews.parquet").read_bytes()
    )
    command(f"backfill {source} --month 2024-02")
    command(f"merge {source}")
    command(f"stream peer_average --inbox {inbox.parent} {source}")
    tables = (tmp_path / "warehouse").glob("tables/*/billing/*")
    assert {table.name for table in tables if any(table.rglob("*.parquet"))} == {
        "peer_baseline_by_month",
        "reviewed_readings",
        "standing_averages",
        "live_peer_average",
    }


def test_report_does_not_overwrite_existing_output(spark, command, source, tmp_path):
    line = f"report individual_average {source} --output {tmp_path}/out"
    command(line, on_warehouse=False)
    with pytest.raises(Exception, match="already exists"):
        command(line, on_warehouse=False)
    assert spark.read.parquet(f"{tmp_path}/out").count() == 2


def test_check_source(command, database_url):
    command(f"check-source VALUES(1) --jdbc-url {database_url}", on_warehouse=False)
    line = "check-source VALUES(1) --jdbc-url jdbc:derby:memory:absent"
    assert "not found" in command(line, code=1, on_warehouse=False)


@pytest.mark.parametrize(
    "line",
    [
        "run",
        "edit orders",
        "stream peer_average",
        "run --job absent.module:job",
        "run --jdbc-url x --split activities=product_id",
        "run --jdbc-url x --password-env METERLAKE_TEST_UNSET",
    ],
)
def test_invalid_arguments_exit_with_usage_error(command, line):
    with pytest.raises(SystemExit, match="2"):
        command(line)


def test_tables_persist_across_processes(source, tmp_path):
    paths = [str(Path(meterlake.__file__).parents[1]), os.environ.get("PYTHONPATH")]
    env = os.environ | {"PYTHONPATH": os.pathsep.join(filter(None, paths))}
    settings = (
        "# one environment\n--warehouse lake\n--conf spark.sql.shuffle.partitions=2\n"
    )
    (tmp_path / "test.options").write_text(settings)
    for line in (f"run {source}", "validate"):
        args = f"{line} {CUSTOM_JOB_ARGS} @test.options".split()
        cmd = [sys.executable, "-m", "meterlake", *args]
        subprocess.run(cmd, cwd=tmp_path, env=env, check=True, timeout=300)
