from datetime import datetime

import pytest

from tallyhouse.cli import build_parser, discover_jobs, main
from tallyhouse.sources.stored import read_table
from tests.support import append_input_rows, collect_sorted_tuples


def test_every_job_supports_help(capsys):
    parser = build_parser()
    for domain, jobs in discover_jobs().items():
        for arguments in ([domain], *([domain, name] for name in jobs)):
            with pytest.raises(SystemExit, match="0"):
                parser.parse_args([*arguments, "--help"])
    assert "--files-per-batch" in capsys.readouterr().out


def test_result_can_be_saved_and_exported(spark, tmp_path, capsys):
    data_dir = append_input_rows(
        tmp_path, "daily_cases", [{"location": "Here", "date": datetime(2020, 1, 1)}]
    )
    table_path = f"{tmp_path}/saved"
    export_dir = f"{tmp_path}/plain"
    main(
        [
            "outbreak",
            "infection_snapshot",
            "--data-dir",
            data_dir,
            "--run-date",
            "2020-01-02",
            "--save",
            table_path,
        ]
    )
    main(["upkeep", "export_table", "--path", table_path, "--parquet-dir", export_dir])
    assert "Here" in capsys.readouterr().out
    assert collect_sorted_tuples(spark.read.parquet(export_dir), "location") == [
        ("Here",)
    ]


def test_streaming_job_accepts_batch_size_and_rules_options(
    spark, awkward_dir, tmp_path
):
    spark.sql("SELECT 'heat' AS metric, 1000D AS min_value").write.parquet(
        f"{tmp_path}/rules"
    )
    options = [
        "--output-dir",
        f"{tmp_path}/out",
        "--rules",
        f"{tmp_path}/rules",
        "--files-per-batch",
        "1",
    ]
    main(["sensors", "threshold_alerts_stream", "--data-dir", awkward_dir, *options])
    assert set(
        collect_sorted_tuples(read_table(spark, f"{tmp_path}/out/alerts"), "metric")
    ) == {("heat",)}
    assert (tmp_path / "out" / "progress" / "commits" / "1").exists()
