import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tallyhouse.llm import bpe, jobs
from tallyhouse.session import materialize
from tests.llm.corpus import (
    create_documents_df,
    preserves_conflicting_columns,
    make_edge_case_rows,
)
from tests.support import read_input_rows


def run_stages(spark, docs_df, data_dir):
    """Run the pipeline stages in order and return their outputs keyed by stage name."""
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = results[name] = materialize(stage(spark, docs_df, data_dir))
    return results


def test_each_stage_affects_only_its_target_rows(spark, sample_dir):
    high_quality_ids = {
        label["doc_id"]
        for label in read_input_rows(sample_dir, "labels")
        if label["quality"]
    }
    texts = [
        doc["text"]
        for doc in read_input_rows(sample_dir, "documents")
        if doc["doc_id"] in high_quality_ids
    ]
    clean_texts = [
        text for text in texts if len(text) > 1500 and not any(map(str.isdigit, text))
    ]
    benchmark_text = read_input_rows(sample_dir, "benchmark")[0]["text"]
    # The email address and the corrupted text are synthetic test data.
    rows = [
        (1, clean_texts[0]),
        (2, clean_texts[1].upper().replace(" ", "!! ")),
        (3, None),
        (4, ""),
        (5, clean_texts[0]),
        (1, clean_texts[0]),
    ]
    rows += [
        (6, benchmark_text),
        (7, f"{clean_texts[2]} jo@mail.example"),
        (None, clean_texts[3]),
    ]
    docs_df = create_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    results = run_stages(spark, docs_df, sample_dir)
    assert {
        name: sorted(row.doc_id or 0 for row in stage_df.collect())
        for name, stage_df in results.items()
    } == {
        "quality": [0, 1, 1, 5, 6, 7],
        "near_dedup": [0, 1, 6, 7],
        "decontamination": [0, 1, 7],
        "pii": [0, 1, 7],
        "bpe": [0, 1, 7],
    }
    encoded_df = results.pop("bpe")
    assert all(
        stage_df.dtypes == docs_df.dtypes for stage_df in results.values()
    ) and preserves_conflicting_columns(encoded_df)
    final_rows = bpe.decode(encoded_df, jobs.load_vocabulary()).collect()
    decoded = {row.doc_id: row.decoded.decode() for row in final_rows}
    assert decoded == {
        1: clean_texts[0],
        7: f"{clean_texts[2]} [EMAIL]",
        None: clean_texts[3],
    }
    assert all(
        (row.n_chars, row.n_tokens) == (len(row.text), len(row.token_ids))
        for row in final_rows
    )


@pytest.mark.parametrize(
    ("name", "dropped"),
    [("near_dedup", 4), ("decontamination", 0), ("pii", 0), ("bpe", 0)],
)
def test_downstream_stages_handle_unfiltered_edge_case_rows(
    spark, sample_dir, name, dropped
):
    docs_df = create_documents_df(spark, make_edge_case_rows()).withColumn(
        "n_chars", lit(None).cast("long")
    )
    result_df = materialize(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, sample_dir)
    ).drop("token_ids", "n_tokens")
    assert result_df.count() == len(make_edge_case_rows()) - dropped and set(
        result_df.collect()
    ) <= set(docs_df.collect())


def test_empty_tables_pass_through_every_stage(spark, sample_dir, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        jobs.read_corpus_table(spark, sample_dir, table).limit(0).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.columns[-2:] == ["token_ids", "n_tokens"]
        and result_df.collect() == []
    )
