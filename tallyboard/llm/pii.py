"""PII detection and masking with regex patterns and a conditional random field (CRF).

Patterns find well-formed emails, IP addresses, card numbers and international phone numbers. A
linear-chain CRF over word shapes adds what they miss: obfuscated emails, national phone formats,
mistyped card numbers, national IDs, credentials and names after a title. It is trained on a
small labelled table, broadcast, and decoded line by line with Viterbi in NumPy batches.

Each text is processed in full, row by row, without a shuffle. Duplicate rows are preserved, empty
input gives empty output, and other columns pass through unless they share an output column's name.
"""

from bisect import bisect_right
from collections.abc import Iterable
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, xxhash64

from tallyboard.llm.crf import Crf, fit_crf
from tallyboard.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from tallyboard.llm.tasks import decode_strings, apply_bytes_udf
from tallyboard.llm.word_shapes import NUM_FORMS, Tokens, tokenize

PII_KINDS = (*PATTERN_KINDS, "national_id", "secret", "name")

# Keywords that precede PII or spell out its symbols. Each group is treated as a separate word form.
_CONTEXT_KEYWORDS = (
    ("at",),
    ("dot",),
    ("mr", "mrs", "ms", "dr", "prof"),
    ("phone", "tel", "call", "fax", "mobile"),
    ("ssn",),
    ("token", "key", "secret", "password", "bearer"),
)
# Token lengths at which a new length bucket starts.
_LENGTH_BUCKET_BOUNDS = (2, 3, 4, 5, 6, 7, 8, 9, 10, 12, 15, 16, 20)
_LENGTH_TO_BUCKET = np.searchsorted(
    _LENGTH_BUCKET_BOUNDS, np.arange(_LENGTH_BUCKET_BOUNDS[-1] + 1), "right"
)
# A shape combines word form, length bucket and whether the token is attached to the previous one.
_SHAPE_DIMS = (NUM_FORMS + len(_CONTEXT_KEYWORDS), len(_LENGTH_BUCKET_BOUNDS) + 1, 2)
# BIO encoding: 0 is outside any span; for kind k, 2k + 1 begins a span and 2k + 2 continues it.
_NUM_LABELS = 2 * len(PII_KINDS) + 1

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int32(),
    "end": pa.int32(),
    "by_pattern": pa.bool_(),
}


def train_tagger(examples: DataFrame, max_examples: int = 20_000) -> Crf:
    """Fit the CRF on ``text, spans``, where a span has a ``kind``, a ``start`` and an ``end``.

    At most ``max_examples`` rows are sampled by hash; they should be lines or short passages.
    Null ``text`` and ``spans`` values are treated as empty, and spans with a null field or an
    unknown kind are ignored. With no training data, the tagger predicts no spans.
    """
    training_df = examples.select(coalesce("text", lit("")).alias("text"), "spans")
    rows = training_df.orderBy(xxhash64("text", "spans")).limit(max_examples).collect()
    tokens = tokenize([row.text for row in rows])
    labels = np.zeros(len(tokens.text), np.int64)
    for row_idx, row in enumerate(rows):
        indices = np.arange(*np.searchsorted(tokens.text, [row_idx, row_idx + 1]))
        for span in filter(None, row.spans or []):
            if span.kind in PII_KINDS and None not in span:
                span_indices = indices[
                    (tokens.end[indices] > span.start)
                    & (tokens.start[indices] < span.end)
                ]
                labels[span_indices] = 2 * PII_KINDS.index(span.kind) + 2
                labels[span_indices[:1]] -= 1
    return fit_crf(
        _encode_token_shapes(tokens),
        tokens.opens_line,
        labels,
        _shape_attributes(),
        _NUM_LABELS,
    )


def find_personal_data(docs: DataFrame, tagger: Crf, text: str = "text") -> DataFrame:
    """Add ``spans`` (``kind, start, end, by_pattern``), sorted in ``PII_KINDS`` order, then by start.

    Offsets are in code points and ``end`` is exclusive. All pattern matches are included, even
    where kinds overlap; a predicted span is added unless a match contains it. A null or empty text
    has no spans.
    """
    tagger_bc = docs.sparkSession.sparkContext.broadcast(tagger)

    def detect_batch(texts: pa.BinaryArray) -> pa.Array:
        results = []
        for matched, predicted in _detect_spans(tagger_bc.value, decode_strings(texts)):
            spans = [(*span, True) for span in matched] + [
                (*span, False) for span in predicted
            ]
            results.append(
                sorted(spans, key=lambda span: (PII_KINDS.index(span[0]), *span[1:]))
            )
        return pa.array(results, pa.list_(pa.struct(_SPAN_FIELDS)))

    return docs.withColumn(
        "spans", apply_bytes_udf(docs.sparkSession, text, detect_batch, _SPANS_TYPE)
    )


def mask_personal_data(docs: DataFrame, tagger: Crf, text: str = "text") -> DataFrame:
    """Replace each span ``find_personal_data`` detects in ``text`` with its kind, e.g. ``<EMAIL>``.

    Overlapping spans are merged and use the first span's placeholder. A null text stays null.
    """
    tagger_bc = docs.sparkSession.sparkContext.broadcast(tagger)

    def mask_batch(texts: pa.BinaryArray) -> pa.Array:
        strings = decode_strings(texts)
        spans = [
            matched + predicted
            for matched, predicted in _detect_spans(tagger_bc.value, strings)
        ]
        return pa.array(
            [_mask_spans(*pair) if pair[1] else None for pair in zip(strings, spans)],
            "str",
        )

    # Only modified texts are sent back from the Python worker.
    masked = apply_bytes_udf(docs.sparkSession, text, mask_batch, "string")
    return docs.withColumn(text, coalesce(masked, text))


def _detect_spans(
    tagger: Crf, texts: list[str]
) -> Iterable[tuple[list[Span], list[Span]]]:
    """Yield each text's pattern matches and the predicted spans not contained in any match."""
    for text, predicted in zip(texts, _predict_spans(tagger, texts)):
        matched = find_pattern_spans(text)
        intervals = sorted((span.start, span.end) for span in matched)
        max_ends = [0, *accumulate((end for _, end in intervals), max)]
        covered_ends = (
            max_ends[bisect_right(intervals, (span.start, len(text)))]
            for span in predicted
        )
        yield matched, [
            span for span, end in zip(predicted, covered_ends) if end < span.end
        ]


def _predict_spans(tagger: Crf, texts: list[str]) -> list[list[Span]]:
    tokens = tokenize(texts)
    labels = tagger.decode(_encode_token_shapes(tokens), tokens.opens_line)
    spans = [[] for _ in texts]
    for i in np.flatnonzero(labels).tolist():
        kind_idx, is_inside = divmod(int(labels[i]) - 1, 2)
        text_spans = spans[tokens.text[i]]
        start = int(tokens.start[i])
        if (
            is_inside
            and not tokens.opens_line[i]
            and (labels[i - 1] - 1) // 2 == kind_idx
        ):
            start = text_spans.pop().start
        text_spans.append(Span(PII_KINDS[kind_idx], start, int(tokens.end[i])))
    return spans


def _encode_token_shapes(tokens: Tokens) -> np.ndarray:
    form = tokens.form.copy()
    keyword_forms = _build_keyword_forms()
    is_keyword = np.isin(tokens.word_hash, np.fromiter(keyword_forms, np.uint64))
    form[is_keyword] = [
        keyword_forms[word_hash] for word_hash in tokens.word_hash[is_keyword].tolist()
    ]
    length_bucket = _LENGTH_TO_BUCKET.take(tokens.end - tokens.start, mode="clip")
    return np.ravel_multi_index((form, length_bucket, tokens.is_glued), _SHAPE_DIMS)


def _shape_attributes() -> np.ndarray:
    """Return two feature ids per shape: (form, length bucket) and (form, is attached)."""
    num_forms, num_buckets, _ = _SHAPE_DIMS
    form, bucket, is_attached = np.indices(_SHAPE_DIMS).reshape(3, -1)
    return np.column_stack(
        [form * num_buckets + bucket, num_forms * num_buckets + 2 * form + is_attached]
    )


@cache
def _build_keyword_forms() -> dict[int, int]:
    keywords = tokenize([" ".join(group) for group in _CONTEXT_KEYWORDS])
    return dict(zip(keywords.word_hash.tolist(), (NUM_FORMS + keywords.text).tolist()))


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, offset = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= offset:
            parts += [text[offset : span.start], f"<{span.kind.upper()}>"]
        offset = max(offset, span.end)
    return "".join([*parts, text[offset:]])
