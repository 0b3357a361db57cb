import re

import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.license_expressions import evaluate, to_postfix, tokenize_expression
from tallyhouse.llm.licenses import LicensePolicy, scan_licenses
from tests.llm.corpus import (
    create_documents_df,
    preserves_conflicting_columns,
    make_edge_case_rows,
)
from tests.support import read_input_rows, collect_sorted_tuples

POLICY = LicensePolicy()


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


@pytest.mark.parametrize(
    ("written", "postfix", "score"),
    [
        ("MIT", "mit", 0.9),
        (
            "MIT OR GPL-3.0-only AND CC-BY-NC-4.0",
            "mit gpl-3.0-only cc-by-nc-4.0 and or",
            0.9,
        ),
        (
            "(MIT OR GPL-3.0-only) AND CC-BY-NC-4.0",
            "mit gpl-3.0-only or cc-by-nc-4.0 and",
            0.1,
        ),
        (
            "MIT AND GPL-2.0+ WITH Classpath-exception-2.0",
            "mit gpl-2.0+ classpath-exception-2.0 with and",
            0.6,
        ),
        ("GPL-2.0 WITH Unheard-of", "gpl-2.0 unheard-of with", 0.4),
        ("AGPL-3.0 or mit", "agpl-3.0 mit or", 0.9),
        ("MIT AND LicenseRef-Own", "mit licenseref-own and", 0.5),
        ("MIT and then some prose", "mit", 0.9),
        ("MIT. OR CC0-1.0", "mit", 0.9),
        ("GPL-2.0\nOR MIT", "gpl-2.0", 0.4),
        ("GPL-2.0 OR (MIT", "gpl-2.0", 0.4),
        ("MIT) OR CC0-1.0 */", "mit", 0.9),
    ],
)
def test_parses_and_scores_spdx_expressions(written, postfix, score):
    parsed = to_postfix(tokenize_expression(written.encode(), 0), POLICY.is_known)
    assert parsed == postfix.split()
    assert evaluate(parsed, POLICY.score, POLICY.with_exception) == score


@pytest.mark.parametrize("written", ["", "AND MIT", "()", "(MIT", "(" * 100_000])
def test_malformed_expression_parses_to_empty_list(written):
    assert to_postfix(tokenize_expression(written.encode(), 0), POLICY.is_known) == []


def test_detects_license_notices_and_spdx_tags(spark):
    cases = {
        "ALL rights,\nreserved; all rights reserved": ([0, 3], ["reserved"], 0.0),
        "small rights reserved, cc bye, écc by": ([], [], 0.5),
        "The GNU Lesser General Public License": ([2, 3], ["gpl", "lgpl"], 0.6),
        "CC BY-NC 4.0": ([0, 0], ["cc-by", "cc-by-nc"], 0.1),
        "é // SPDX-License-Identifier: (MIT OR GPL-2.0)\ncc by": (
            [9],
            ["cc-by", "gpl", "mit"],
            0.9,
        ),
        "SPDX-License-Identifier": ([], ["unknown"], 0.5),
    }
    for row in scan_licenses(create_documents_df(spark, enumerate(cases))).collect():
        scan = row.license
        assert (
            [notice.word for notice in scan.notices],
            scan.labels,
            scan.score,
        ) == cases[row.text]


def test_edge_case_rows_and_empty_table(spark):
    scanned_df = scan_licenses(create_documents_df(spark, make_edge_case_rows()))
    expected = [(len(split_words(text)), 0.5) for _, text in make_edge_case_rows()]
    assert collect_sorted_tuples(
        scanned_df, "license.n_words", "license.score"
    ) == sorted(expected)
    assert preserves_conflicting_columns(scanned_df)
    assert scan_licenses(create_documents_df(spark, [])).collect() == []


def test_job_notice_positions_match_brute_force(spark, sample_dir):
    labels = {
        b"cc by": "cc-by",
        b"general public license": "gpl",
        b"all rights reserved": "reserved",
    }
    result = {row.doc_id: row for row in jobs.license_scan(spark, sample_dir).collect()}
    for doc in read_input_rows(sample_dir, "documents"):
        words, row = split_words(doc["text"]), result.pop(doc["doc_id"])
        ngrams = {
            (pos, b" ".join(words[pos : pos + n]))
            for pos in range(len(words))
            for n in (2, 3)
        }
        label_by_pos = {pos: labels[ngram] for pos, ngram in ngrams if ngram in labels}
        bounds = min(label_by_pos, default=None), max(label_by_pos, default=None)
        assert row[1:6] == (
            len(words),
            len(label_by_pos),
            *bounds,
            ",".join(sorted(set(label_by_pos.values()))),
        )
        assert (
            set(label_by_pos.values()) <= set(row.labels.split(","))
            and 0 <= row.score <= 1
        )
    assert not result
