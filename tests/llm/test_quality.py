from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.crf import ChainCRF
from tallyhouse.llm.quality import drop_low_quality, fit_quality_model, score_quality
from tests.llm.corpus import (
    create_documents_df,
    preserves_conflicting_columns,
    make_edge_case_rows,
    prose,
)
from tests.support import read_input_rows


def junk(seed, words):
    """Generate synthetic, deliberately corrupted text."""
    return prose(seed, words).upper().replace(" ", "### ")


def create_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    docs_df = create_documents_df(
        spark,
        [
            *((n, (prose if n % 3 else junk)(n, 120)) for n in range(200)),
            *make_edge_case_rows(),
        ],
    )
    edge_case_labels = [
        (None, 1),
        (901, 1),
        (902, 0),
        (904, None),
        (906, 1),
        (906, 1),
        (907, 0),
        (907, 1),
        (5000, 0),
    ]
    return fit_quality_model(
        docs_df,
        create_labels_df(
            spark, [*((n, int(n % 3 > 0)) for n in range(200)), *edge_case_labels]
        ),
    )


def test_crf_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([1, 0, 5, 3])
    crf = ChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(9, 3))
    expected = []
    for rows in np.split(features, np.cumsum(lengths)[:-1]):
        label_sequences = np.array(list(product((0, 1), repeat=len(rows))))
        transition_scores = [
            sum(crf.transitions[pair] for pair in pairwise(labels))
            for labels in label_sequences
        ]
        expected += list(
            np.average(
                label_sequences,
                0,
                np.exp(label_sequences @ rows @ crf.weights + transition_scores),
            )
        )
    assert crf.marginals(features, lengths) == pytest.approx(expected)


def test_fitted_crf_outperforms_per_item_baseline():
    rng = np.random.default_rng(1)
    lengths = np.full(100, 40)
    labels = np.cumsum(rng.random(4000) < 0.05) % 2
    features = np.column_stack(
        [np.ones(4000), 2 * labels - 1 + 1.5 * rng.normal(size=4000)]
    )
    crf = ChainCRF.fit(features[:2000], labels[:2000], lengths[:50])
    accuracy = np.mean(
        (crf.marginals(features[2000:], lengths[50:]) > 0.5) == labels[2000:]
    )
    assert accuracy > np.mean((features[2000:, 1] > 0) == labels[2000:]) + 0.1


def test_score_is_length_weighted_mean_of_line_scores(spark, model):
    good_text = prose(300, 600)
    bad_text = junk(301, 200)
    result = (
        create_documents_df(spark, [(1, f"{good_text}\n\n{bad_text}")])
        .select(score_quality("text", model))
        .first()[0]
    )
    lengths = [len(line.encode()) for line in f"{good_text}\n{bad_text}".splitlines()]
    assert result.line_scores[0] > 0.9 and result.line_scores[-1] < 0.1
    assert result.score == pytest.approx(
        np.average(result.line_scores, weights=lengths)
    )
    assert result.score == pytest.approx(
        len(good_text) / len(good_text + bad_text), abs=0.1
    )


def test_drops_corrupted_and_blank_texts_but_keeps_other_edge_case_rows(spark, model):
    rows = [row for row in make_edge_case_rows() if row[0] != 909]
    filtered_df = drop_low_quality(
        create_documents_df(spark, [*rows, (1, junk(400, 50))]), model
    )
    assert Counter(row[:2] for row in filtered_df.collect()) == Counter(
        row for row in rows if (row[1] or "").strip()
    )
    assert preserves_conflicting_columns(filtered_df)


def test_untrained_model_keeps_non_blank_texts_and_handles_empty_table(spark):
    untrained_model = fit_quality_model(
        create_documents_df(spark, []), create_labels_df(spark, [])
    )
    assert (
        drop_low_quality(
            create_documents_df(spark, [(1, "###"), (2, None)]), untrained_model
        ).count()
        == 1
    )
    assert (
        drop_low_quality(create_documents_df(spark, []), untrained_model).collect()
        == []
    )


def test_held_out_accuracy(spark, large_sample_dir):
    true_labels = {
        label["doc_id"]: label["quality"]
        for label in read_input_rows(large_sample_dir, "labels")
    }
    rows = jobs.quality_scores(spark, large_sample_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    for label in (0, 1):
        held_out = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) > 0.97


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    flipped_label_expr = (
        "IF(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality) AS quality"
    )
    for table, columns in {
        "documents": ["*"],
        "labels": ["doc_id", flipped_label_expr],
    }.items():
        df = jobs.read_corpus_table(spark, sample_dir, table)
        df.selectExpr(*columns).write.parquet(f"{tmp_path}/{table}.parquet")
    original_model, flipped_model = (
        jobs.train_quality_model(spark, data_dir)
        for data_dir in (sample_dir, str(tmp_path))
    )
    assert np.array_equal(original_model.weights, flipped_model.weights)
