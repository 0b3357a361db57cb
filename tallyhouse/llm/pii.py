"""Finding and redacting personal data, with SQL functions alone and without a shuffle.

For each kind, a regular expression proposes spans, a validator such as a checksum confirms them,
and the words around a span raise or lower its score.
"""

import operator
from codecs import BOM_UTF32_BE
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_prepend,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    encode,
    forall,
    format_string,
    greatest,
    least,
    left,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    upper,
    when,
)

from tallyhouse.llm.arrays import let, prefix_scan
from tallyhouse.llm.texts import text_or_empty

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
CONTEXT_GAIN, CONTEXT_LOSS = 0.3, 0.2

_SPANS_DDL = "array<struct<kind:string,start:int,end:int,score:double>>"
# The mark brackets proposals in a working copy of the text. Marks that the text had become the stand-in.
_MARK, _STAND_IN = "\x01", "\x02"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def is_card_number(value: Column) -> Column:
    """13 to 19 digits that pass the Luhn check."""

    def weighted(digit: Column, place: Column) -> Column:
        return (
            when(place % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    def passes(digits: Column) -> Column:
        total = aggregate(
            transform(split(reverse(digits), ""), weighted), lit(0), operator.add
        )
        return when(length(digits).between(13, 19), total % 10 == 0).otherwise(False)

    return let(_extract_digits(value), passes)


def is_iban(value: Column) -> Column:
    """15 to 34 characters that leave 1 modulo 97, with the first four moved to the end and A to Z as 10 to 35."""

    def step(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    def passes(compact: Column) -> Column:
        rotated = split(regexp_replace(compact, "^(.{4})(.*)", "$2$1"), "")
        return length(compact).between(15, 34) & (aggregate(rotated, lit(0), step) == 1)

    return let(replace(value, lit(" ")), passes)


def is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda part: coalesce(part.try_cast("int") <= 255, lit(False)),
    )


def is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


def is_social_security_number(value: Column) -> Column:
    """No part is all zeros, and the first is in a range that is issued."""
    return ~value.rlike("^(?:000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class PiiRecognizer:
    """One kind of personal data.

    ``pattern`` is a Java regular expression. A text without the ``needs`` string is not searched.
    ``for_words`` and ``against_words`` are lower-case words that make a nearby span more or less likely.
    """

    kind: str
    pattern: str
    score: float
    confirm: Callable[[Column], Column] | None = None
    needs: str = ""
    for_words: Sequence[str] = ()
    against_words: Sequence[str] = ()


# Possessive repeats and look-behinds keep these patterns linear in time, and off the stack, on long runs.
EMAIL = PiiRecognizer(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    0.9,
    needs="@",
    for_words=("email", "mail", "contact", "correo", "courriel", "kontakt"),
    against_words=("git", "ssh"),
)
IP = PiiRecognizer(
    "ip",
    r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    0.75,
    is_ip_address,
    for_words=("ip", "address", "host", "client", "login"),
    against_words=("version", "release", "section"),
)
CARD = PiiRecognizer(
    "card",
    r"[0-9](?:[ -]?[0-9]){12,}+",
    0.8,
    is_card_number,
    for_words=(
        "card",
        "credit",
        "visa",
        "mastercard",
        "amex",
        "karte",
        "carte",
        "tarjeta",
    ),
    against_words=("isbn", "imei", "order", "tracking"),
)
PHONE = PiiRecognizer(
    "phone",
    r"\+[0-9][ ().0-9-]+[0-9]",
    0.75,
    is_phone_number,
    needs="+",
    for_words=(
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    against_words=("sum", "total", "balance"),
)
IBAN = PiiRecognizer(
    "iban",
    r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    0.8,
    is_iban,
    for_words=("iban", "account", "bank", "konto", "compte", "cuenta"),
)
SOCIAL_SECURITY = PiiRecognizer(
    "ssn",
    r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    0.4,
    is_social_security_number,
    needs="-",
    for_words=("ssn", "social", "security", "taxpayer"),
    against_words=("part", "order", "invoice"),
)
ACCESS_KEY = PiiRecognizer(
    "access_key",
    r"AKIA[A-Z0-9]{16}(?![A-Za-z0-9])",
    0.8,
    needs="AKIA",
    for_words=("key",),
)
SECRET = PiiRecognizer(
    "secret",
    r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{32,}+",
    0.3,
    lambda value: value.rlike("[0-9]") & value.rlike("[A-Za-z]"),
    for_words=("token", "secret", "password", "key", "apikey", "bearer"),
    against_words=("commit", "checksum", "hash"),
)
RECOGNIZERS = (EMAIL, IP, CARD, PHONE, IBAN, SOCIAL_SECURITY, ACCESS_KEY, SECRET)


def _score_with_context(
    recognizer: PiiRecognizer, before: Column, after: Column
) -> Column:
    width = lit(CONTEXT_CHARACTERS)
    nearby = split(
        lower(concat_ws(" ", right(before, width), left(after, width))), r"\P{L}+"
    )

    def adjusted(words: Column) -> Column:
        score = lit(recognizer.score)
        for listed, change in (
            (recognizer.for_words, CONTEXT_GAIN),
            (recognizer.against_words, -CONTEXT_LOSS),
        ):
            if listed:
                score += when(
                    arrays_overlap(words, lit(list(listed))), change
                ).otherwise(0.0)
        return F.round(least(score, lit(1.0)), 2)

    return let(nearby, adjusted)


def _find_recognizer_spans(text: Column, recognizer: PiiRecognizer) -> Column:
    """One pass of the pattern cuts the text into pieces, of which every second one is a proposal."""

    def confirmed(pieces: Column, ends: Column) -> Column:
        def span(piece: Column, n: Column) -> Column:
            found = struct(
                lit(recognizer.kind).alias("kind"),
                ends[n - 1].alias("start"),
                ends[n].alias("end"),
                _score_with_context(recognizer, pieces[n - 1], pieces[n + 1]).alias(
                    "score"
                ),
            )
            return when(
                n % 2 == 1,
                when(recognizer.confirm(piece), found) if recognizer.confirm else found,
            )

        return array_compact(transform(pieces, span))

    def located(pieces: Column) -> Column:
        ends = prefix_scan(transform(pieces, lambda piece: length(piece)), operator.add)
        return when(size(pieces) > 1, let(ends, lambda bound: confirmed(pieces, bound)))

    pieces = split(regexp_replace(text, recognizer.pattern, f"{_MARK}$0{_MARK}"), _MARK)
    return coalesce(
        when(text.contains(recognizer.needs), let(pieces, located)),
        array().cast(_SPANS_DDL),
    )


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[PiiRecognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
    text: str = "text",
) -> DataFrame:
    """Add ``pii``, the confirmed spans ``(kind, start, end, score)`` that reach ``min_score``.

    Spans are in the order of the recognizers, then of the text. They count code points from 0, and
    ``end`` is exclusive. Those of one kind are leftmost and never overlap; a proposal that fails is
    not tried again in part. The context of a span ends at the next proposal of its kind. At the
    default score no context removes an email, IP, card, phone or IBAN, while social security numbers
    and secrets need a word in their favour.

    A null or empty text has no spans, long texts and repeated rows are each searched whole, and an
    empty table stays empty. Other columns are kept, but an old ``pii`` is replaced.
    """
    return docs.withColumn("pii", _find_pii_spans(text, recognizers, min_score))


def _find_pii_spans(
    text: str, recognizers: Sequence[PiiRecognizer], min_score: float
) -> Column:
    unmarked = replace(text_or_empty(text), lit(_MARK), lit(_STAND_IN))
    spans = let(
        unmarked,
        lambda bound: concat(
            *(_find_recognizer_spans(bound, each) for each in recognizers)
        ),
    )
    return F.filter(spans, lambda span: span["score"] >= min_score)


def _replace_spans(text: Column, spans: Column) -> Column:
    """``spans`` must be in the order of their starts."""

    def assemble(wide: Column, reach: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            # The decoder swallows one byte order mark, which must not be the text's own.
            marked = concat(
                lit(BOM_UTF32_BE), wide.substr(4 * start + 1, 4 * (end - start))
            )
            return decode(marked, "UTF-32")

        def through(span: Column, n: Column) -> Column:
            placeholder = format_string("[%s]", upper(span["kind"]))
            return when(
                span["start"] >= reach[n],
                concat(between(reach[n], span["start"]), placeholder),
            )

        rest = between(element_at(reach, -1), length(text))
        return concat(array_join(transform(spans, through), ""), rest)

    covered_to = array_prepend(
        prefix_scan(transform(spans, lambda span: span["end"]), greatest), 0
    )
    # With four bytes for every code point, a cut need not count its way through the text.
    return let(
        encode(text, "UTF-32"),
        lambda wide: let(covered_to, lambda reach: assemble(wide, reach)),
    )


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[PiiRecognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
    text: str = "text",
) -> DataFrame:
    """Replace the spans of `find_pii` in the text column by placeholders such as ``[EMAIL]``.

    Overlapping spans become one placeholder, that of the first and then longest. Texts without
    spans, null ones included, stay as they are.
    """

    def sort_key(span: Column) -> Column:
        return struct(
            span["start"].alias("start"),
            (-span["end"]).alias("longest_first"),
            span.alias("span"),
        )

    in_order = sort_array(
        transform(_find_pii_spans(text, recognizers, min_score), sort_key)
    )["span"]
    original = col(text).cast("string")
    redacted = let(
        in_order, lambda spans: when(size(spans) > 0, _replace_spans(original, spans))
    )
    return docs.withColumn(text, coalesce(redacted, original))
