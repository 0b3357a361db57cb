import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError

from tallyhouse.operators.relational import drop_columns
from tallyhouse.sources.csv_files import load_csv, read_csv, write_csv
from tallyhouse.sources.inputs import validate_schema, create_literal_df
from tallyhouse.sources.stored import read_table
from tests.support import collect_sorted_tuples

COLUMNS = {"name": "string", "n": "bigint", "note": "string"}
TEXT_STRATEGY = st.text(
    st.one_of(st.sampled_from('",\\\n\r #\t'), st.characters(codec="utf-8")), min_size=1
)


def load(spark, base_dir, **files):
    (base_dir / "in").mkdir()
    for name, content in files.items():
        (base_dir / "in" / f"{name}.csv").write_bytes(content.encode())
    return load_csv(
        spark, f"{base_dir}/in", COLUMNS, f"{base_dir}/table", f"{base_dir}/malformed"
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXT_STRATEGY, min_size=40, max_size=80))
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, texts):
    rows = [(text, index, text) for index, text in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("csv") / "files")
    write_csv(create_literal_df(spark, rows, COLUMNS).coalesce(1), path)
    assert collect_sorted_tuples(read_csv(spark, path, COLUMNS)) == sorted(rows)


def test_malformed_records_are_quarantined(spark, tmp_path):
    # The malformed records are synthetic test data.
    loaded_df = load(
        spark, tmp_path, films="name,n,note\na,1,x\nb,many,x\nc,3\nd,4,x,y\ne,,\n"
    )
    assert collect_sorted_tuples(loaded_df) == [("a", 1, "x"), ("e", None, None)]
    malformed_rows = collect_sorted_tuples(
        read_table(spark, f"{tmp_path}/malformed"), "name", "file"
    )
    assert [name for name, file in malformed_rows if file.endswith("films.csv")] == [
        "b",
        "c",
        "d",
    ]


def test_loads_spreadsheet_export_with_bom_and_crlf(spark, tmp_path):
    loaded_df = load(
        spark, tmp_path, export='\ufeffname,n,note\r\na,1,x\r\nb,2,"two\nlines"\r\n'
    )
    assert collect_sorted_tuples(loaded_df) == [("a", 1, "x"), ("b", 2, "two\nlines")]


def test_loads_files_with_different_line_endings(spark, tmp_path):
    loaded_df = load(
        spark,
        tmp_path,
        first='name,n,note\na,1,"x\r\ny"\n',
        second='name,n,note\r\nb,2,"z"\r\nc,3,\r\n',
    )
    assert collect_sorted_tuples(loaded_df) == [
        ("a", 1, "x\r\ny"),
        ("b", 2, "z"),
        ("c", 3, None),
    ]


def test_large_csv_is_split_into_partitions_when_multi_line_is_disabled(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text("name,n,note\n" + f"a,1,{'x' * 1000}\n" * 10_000)
    df = read_csv(spark, str(tmp_path), COLUMNS, multi_line=False)
    assert df.rdd.getNumPartitions() > 1 and df.filter("n = 1").count() == 10_000


def test_header_mismatch_in_any_file_fails_load(spark, tmp_path):
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        load(
            spark, tmp_path, good="name,n,note\na,1,x\n", swapped="note,n,name\nx,1,a\n"
        )
    with pytest.raises(FileNotFoundError):
        read_table(spark, f"{tmp_path}/table")


def test_read_csv_infers_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text("name,n,share\na,1,0.5\n,,\n")
    inferred_df = read_csv(spark, str(tmp_path))
    assert inferred_df.dtypes == [("name", "string"), ("n", "int"), ("share", "double")]
    assert collect_sorted_tuples(inferred_df) == [(None, None, None), ("a", 1, 0.5)]


def test_validate_schema_accepts_padded_and_reordered_column_names(spark):
    stored_df = spark.sql("SELECT 'x' AS note, 0 AS extra, 1L AS `n `, 'a' AS name")
    assert validate_schema(stored_df, COLUMNS, "table").first().asDict() == {
        "name": "a",
        "n": 1,
        "note": "x",
    }


def test_dropping_unknown_column_raises_error(spark):
    with pytest.raises(ValueError, match="idd"):
        drop_columns(spark.range(1), ["idd"])
