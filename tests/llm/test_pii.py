"""All addresses, numbers and keys in these tests are synthetic or published example values."""

import hashlib
import random
import re
from collections import Counter

from tallyhouse.llm import jobs
from tallyhouse.llm.pii import find_pii, redact_pii
from tests.llm.corpus import (
    create_documents_df,
    preserves_conflicting_columns,
    make_edge_case_rows,
)
from tests.support import read_input_rows, get_physical_plan


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + pos % 2), 10))
            for pos, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def find_pii_by_text(spark, texts):
    return {
        row.text: row.pii
        for row in find_pii(create_documents_df(spark, enumerate(texts))).collect()
    }


def test_spans_match_reference_regexes_on_random_texts(spark):
    rng = random.Random(0)
    fragments = [*"0123456789..--  ++@@(a_é😀\x01", "256"]
    fragments += ["4111111111111111", "10.0.0.1", "a@b.co", "+49 30 1234", " version "]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(1500)]
    for text, spans in find_pii_by_text(
        spark, [*texts, *(text for _, text in make_edge_case_rows())]
    ).items():
        assert [
            span[:3] for span in spans if span.kind in REFERENCE_RULES
        ] == find_reference_spans(text)


def test_checksums_validate_matches_and_context_adjusts_scores(spark):
    cases = {
        "4111 1111 1111 1111": [("card", 0.8)],
        "4111 1111 1111 1112": [],
        "Visa: 4111-1111-1111-1111": [("card", 1.0)],
        "4111111111111111 is the order": [("card", 0.6)],
        "card" + " far" * 20 + " 4111111111111111": [("card", 0.8)],
        "version 1.2.3.4": [("ip", 0.55)],
        "GB82 WEST 1234 5698 7654 32": [("iban", 0.8)],
        "GB82WEST12345698765433": [],
        "078-05-1120": [],
        "SSN 078-05-1120": [("ssn", 0.7)],
        "SSN 000-05-1120": [],
        "ab12" * 10: [],
        'token = "' + "ab12" * 10: [("secret", 0.6)],
    }
    assert {
        text: [(s.kind, s.score) for s in spans]
        for text, spans in find_pii_by_text(spark, cases).items()
    } == cases


def test_pathological_inputs_do_not_hang_or_overflow_stack(spark):
    long_runs = [
        "a" * 300_000 + " @",
        "7" * 300_000,
        "1 " * 150_000,
        "+1" + "-" * 300_000,
    ]
    many_ips = "é 10.0.0.1, " * 30_000
    long_email = "a@b" + ".c" * 100_000
    spans_by_text = find_pii_by_text(spark, [*long_runs, many_ips, long_email])
    assert [span.start for span in spans_by_text.pop(many_ips)] == list(
        range(2, len(many_ips), 12)
    )
    assert [span[:3] for span in spans_by_text.pop(long_email)] == [
        ("email", 0, len(long_email))
    ]
    assert not any(spans_by_text.values())
    assert (
        redact_pii(create_documents_df(spark, [(1, many_ips)])).first().text
        == "é [IP], " * 30_000
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        "\ufeff😀 jo@mail.example\ufeff, \x01 10.0.0.1": "\ufeff😀 [EMAIL]\ufeff, \x01 [IP]",
        "root@10.0.0.1 or +1 (555) 010-9999.": "[EMAIL] or [PHONE].",
        "+1 192.168.100.200@x.example!": "[PHONE]!",
    }
    redacted_df = redact_pii(
        create_documents_df(spark, [*enumerate(cases), *make_edge_case_rows()])
    )
    assert Counter(row[:2] for row in redacted_df.collect()) == Counter(
        [*enumerate(cases.values()), *make_edge_case_rows()]
    )
    assert preserves_conflicting_columns(redacted_df)
    assert redact_pii(find_pii(create_documents_df(spark, []))).collect() == []


def test_job_matches_reference_regexes_without_python_udfs_or_shuffle(
    spark, sample_dir
):
    pii_df = jobs.personal_data(spark, sample_dir)
    result = {row.doc_id: row for row in pii_df.collect()}
    for doc in read_input_rows(sample_dir, "documents"):
        spans, row = find_reference_spans(doc["text"]), result.pop(doc["doc_id"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
        assert row.base_sha256 == hashlib.sha256(
            serialized_spans.encode()
        ).hexdigest() and row.spans.startswith(serialized_spans)
    assert not result and not any(
        name in get_physical_plan(pii_df) for name in ("Python", "Exchange")
    )
