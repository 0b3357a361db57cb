import numpy as np
import pytest

from tallyhouse.plans.profiles import analyse_csv
from tallyhouse.sources.stored import read_table
from tests.support import collect_sorted_tuples


def analyse_csv_content(spark, base_dir, content):
    (base_dir / "export.csv").write_text(content)
    return analyse_csv(
        spark, f"{base_dir}/export.csv", f"{base_dir}/out", threshold=0.9
    )


def test_derives_types_null_rates_and_correlations_without_schema(spark, tmp_path):
    content = 'feature,"a.b, `c`",X,x,\n1, 2e1 ,b,NaN,\n2,40,B,1,\n3,,"two\nlines",1,\n4,80.,, ,\n'
    pairs = {
        (row.feature_a, row.feature_b): row
        for row in analyse_csv_content(spark, tmp_path, content).collect()
    }

    assert collect_sorted_tuples(read_table(spark, f"{tmp_path}/out/profile")) == [
        ("X", "text", 0.25),
        ("_5", "number", 1),
        ("a.b, `c`", "number", 0.25),
        ("feature", "number", 0),
        ("x_4", "text", 0),
    ]
    assert len(pairs) == 25
    assert pairs["a.b, `c`", "feature"][2:] == ("number", 0.25, 3, pytest.approx(1))
    assert pairs["X", "x_4"][2:] == (
        "text",
        0.25,
        4,
        pytest.approx(np.corrcoef([1, 0, 2, -1], [2, 1, 1, 0])[0, 1]),
    )
    assert pairs["_5", "_5"][4:] == (0, None)
    assert read_table(spark, f"{tmp_path}/out/correlation_matrix").toPandas().shape == (
        5,
        6,
    )
    assert read_table(spark, f"{tmp_path}/out/strong_pairs").count() == 4 + 2


def test_handles_header_only_csv(spark, tmp_path):
    assert collect_sorted_tuples(analyse_csv_content(spark, tmp_path, "only\n")) == [
        ("only", "only", "number", None, 0, None)
    ]
