import pytest

from hourbridge.catalog import jobs
from hourbridge.cli import build_arg_parser, main
from tests.builders import (
    entry,
    issue,
    note,
    pages,
    read_table,
    work_order,
    write_tables,
)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])

    assert set(jobs()) <= set(capsys.readouterr().out.split())


def test_passes_typed_options_to_job(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, issues=[issue(1, 1, 2)], work_orders=[work_order(1)]
    )
    options = [
        "--out-dir",
        f"{tmp_path}/out",
        "--run-date",
        "2025-03-04",
        "--hours-per-point",
        "6.5",
    ]

    assert main(["reconcile_planned_hours", data_dir, *options]) == 0
    assert read_table(tmp_path / "out", "work_orders") == [
        work_order(1, 13, note("04.03.2025", 0, 13) + "\n\rold")
    ]


def test_streaming_job_accepts_files_per_batch_and_saves_result(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, issues=[issue(100)], time_entries=[entry(1), entry(2)]
    )

    assert (
        main(
            [
                "stream_daily_hours",
                data_dir,
                "--files-per-batch",
                "1",
                "--save",
                f"{tmp_path}/result.parquet",
            ]
        )
        == 0
    )
    assert [row["hours"] for row in read_table(tmp_path, "result")] == [2]


def test_failed_step_returns_nonzero_exit_code(spark, tmp_path):
    assert (
        main(["sync_all", write_tables(tmp_path, feed_pages=pages("users", []))]) == 1
    )


def test_reads_access_key_from_environment(monkeypatch):
    # The key and host are dummy values.
    monkeypatch.setenv("HOURBRIDGE_ACCESS_KEY", "made-up-key")
    argv = [
        "fetch_run",
        "data",
        "--endpoint",
        "http://tracker.invalid",
        "--run-date",
        "2024-02-01",
    ]

    assert build_arg_parser().parse_args(argv).access_key == "made-up-key"
