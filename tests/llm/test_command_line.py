import runpy
import sys

from tallyhouse.sources.stored import read_table
from tests.llm.corpus import create_documents_df
from tests.support import collect_sorted_tuples


def test_cli_runs_license_scan_and_saves_result(spark, tmp_path, monkeypatch):
    create_documents_df(spark, [(1, "All rights reserved.")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    args = [
        "corpus",
        "license_scan",
        "--data-dir",
        str(tmp_path),
        "--save",
        f"{tmp_path}/saved",
    ]
    monkeypatch.setattr(sys, "argv", ["tallyhouse.llm", *args])
    runpy.run_module("tallyhouse.llm")
    assert collect_sorted_tuples(
        read_table(spark, f"{tmp_path}/saved"), "doc_id", "labels", "score"
    ) == [(1, "reserved", 0)]
