"""Small test corpora. All texts, addresses and numbers in these tests are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wa ñe zé".split()
# Names that collide with the operators' output or temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "_key",
    "_salt",
    "_found",
    "_rank",
    "text_key",
    "fingerprint",
    "term",
    "score",
    "odd.name",
)


def prose(seed: int, words: int) -> str:
    """Generate deterministic sentences of synthetic words, with varying line lengths."""
    rng = random.Random(seed)
    parts = []
    capitalize_next = True
    for _ in range(words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [80, 8, 9, 3])[0]
        parts.append((word.capitalize() if capitalize_next else word) + separator)
        capitalize_next = "." in separator
    return "".join(parts).rstrip(" ,.\n") + "."


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame of up to three partitions, with each conflicting column set to "mine"."""
    rows = list(rows)
    columns = {"doc_id": pa.array([row[0] for row in rows], pa.int64())}
    columns["text"] = pa.array([row[1] for row in rows], pa.string())
    columns |= {
        name: pa.array(["mine"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank and very long texts, null ids, a duplicate row and a duplicate id."""
    return [
        (901, None),
        (902, ""),
        (903, " \n\t "),
        (904, prose(904, 20_000)),
        (None, prose(905, 90)),
        (None, None),
        (906, prose(906, 90)),
        (906, prose(906, 90)),
        (907, prose(907, 90)),
        (907, prose(908, 90)),
        (909, "\ufeffÉCOLE İstanbul \x00\x01 😀 中文\r\nend"),
    ]


def preserves_conflicting_columns(df: DataFrame) -> bool:
    return {
        tuple(row)
        for row in df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS)).collect()
    } <= {("mine",) * len(CONFLICTING_COLUMNS)}


def run_corpus_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{Path(data_dir, table)}.parquet'"
            )
        return connection.sql(query).to_arrow_table()
