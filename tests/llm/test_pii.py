"""Tests for PII detection and masking. All addresses, numbers, names and keys are synthetic."""

import random
import re
from itertools import pairwise, product

import numpy as np
import pytest

from tallyboard.llm.crf import Crf, fit_crf
from tallyboard.llm.pii import find_personal_data, mask_personal_data, train_tagger
from tallyboard.llm.pii_examples import EXAMPLE_SCHEMA, generate_synthetic_examples
from tallyboard.llm.pii_patterns import find_pattern_spans
from tallyboard.llm.word_shapes import tokenize
from tests.llm.corpus import documents, junk, prose, with_extra_columns
from tests.support.results import rows


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_synthetic_examples(spark))


def find_reference_matches(text):
    def extract_digits(match):
        return [int(digit) for digit in re.sub(r"[^0-9]", "", match)]

    def is_card(match):
        doubled = [
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(match)[::-1])
        ]
        return (
            16 <= len(doubled) <= 19 and sum(n - 9 * (n > 9) for n in doubled) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_linear_time_patterns_match_reference_regexes():
    rng, kinds = random.Random(0), set()
    parts = [
        *"@@..+- (é٣",
        "ab",
        "a.b",
        "1",
        "1.2",
        "25.",
        "256",
        "007",
        "4111",
        "11111111",
        "+1",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert find_pattern_spans(text) == find_reference_matches(text), text
        kinds.update(span.kind for span in find_pattern_spans(text))
    assert len(kinds) == 4


def test_patterns_avoid_excessive_backtracking_on_long_runs():
    text = "a" * 300_000 + " " + "7" * 300_000 + ".1.1.1 x@y.zz"
    assert find_pattern_spans(text) == [("email", len(text) - 6, len(text))]


def test_tokens_use_code_point_offsets_and_case_insensitive_hashes():
    texts = ["😀 Été,x9", "", " \nété"]
    tokens = tokenize(texts)
    actual = [
        texts[n][start:end]
        for n, start, end in zip(tokens.text, tokens.start, tokens.end)
    ]
    assert actual == ["😀", "Été", ",", "x9", "été"]
    assert tokens.is_glued.tolist() == [False, False, True, True, False]
    assert tokens.opens_line.tolist() == [True, False, False, False, True]
    assert tokens.word_hash[1] == tokens.word_hash[4] == tokenize(["ÉTÉ"]).word_hash[0]


def test_viterbi_matches_brute_force_decoding():
    rng = np.random.default_rng(0)
    crf = Crf(rng.normal(size=(5, 5, 3)), rng.normal(size=(3, 3)))
    sequences = [rng.integers(4, size=length).tolist() for length in (3, 1, 6, 2, 6, 4)]

    def score(symbols, labels):
        padded = [-1, -1, *symbols, -1, -1]
        positions = product(range(len(symbols)), range(5))
        emission_score = sum(
            crf.emissions[shift, padded[i + shift], labels[i]] for i, shift in positions
        )
        return emission_score + sum(crf.transitions[pair] for pair in pairwise(labels))

    expected = [
        max(product(range(3), repeat=len(s)), key=lambda y: score(s, y))
        for s in sequences
    ]
    is_start = np.concatenate([np.arange(len(symbols)) == 0 for symbols in sequences])
    assert (
        crf.decode(np.concatenate(sequences), is_start).tolist()
        == np.concatenate(expected).tolist()
    )


def test_crf_learns_alternating_labels_from_transitions():
    positions = np.tile(np.arange(12), 40)
    crf = fit_crf(
        np.zeros_like(positions), positions == 0, positions % 2, np.array([[0]]), 2
    )
    assert crf.decode(np.zeros(30, int), np.arange(30) == 0).tolist() == [0, 1] * 15


def test_detects_held_out_spans_with_high_precision_and_recall(spark, tagger):
    held_out_df = generate_synthetic_examples(spark, 600, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    results = [
        ({tuple(span) for span in truth}, {span[:3] for span in spans}, spans)
        for truth, spans in rows(
            find_personal_data(held_out_df, tagger), "truth", "spans"
        )
    ]
    recall_hits = [
        span in predicted for truth, predicted, _ in results for span in truth
    ]
    precision_hits = [
        s[:3] in truth for truth, _, spans in results for s in spans if not s.by_pattern
    ]
    assert np.mean(recall_hits) > 0.95
    assert np.mean(precision_hits) > 0.95


def test_masks_pii_and_preserves_other_text(spark, tagger):
    long_text = prose(0, 30_000)
    pii_cases = {
        "😀 Write to ann.lee@mail.example.org, or 10.0.0.12.": "😀 Write to <EMAIL>, or <IP>.",
        "Ask bob [at] shop [dot] com\nor (202) 555-0147 now": "Ask <EMAIL>\nor <PHONE> now",
        "Paid by 4111 1111 1111 1112 today": "Paid by <CARD> today",
        'set token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0" here': 'set token = "<SECRET>" here',
        "seen by Dr. Ann Lee today": "seen by Dr. <NAME> today",
        f"{long_text} +1 (202) 555-0147": f"{long_text} <PHONE>",
    }
    clean_texts = [
        None,
        "",
        " \n",
        "In 2019-2021 we sold 1,204,000 at $3.50 each.",
        "at at at at at",
    ]
    clean_texts += [make_text(seed) for seed in range(9) for make_text in (prose, junk)]
    docs_df = with_extra_columns(
        documents(spark, [(1, text) for text in [*pii_cases, *clean_texts]]), "spans"
    )
    expected = [(text, "kept") for text in [*pii_cases.values(), *clean_texts]]
    assert rows(mask_personal_data(docs_df, tagger), "text", "spans") == expected


def test_tagger_without_valid_examples_returns_only_pattern_matches(spark):
    invalid_df = spark.createDataFrame(
        [(None, None), ("", [None, ("email", None, 3)])], EXAMPLE_SCHEMA
    )
    docs_df = with_extra_columns(
        documents(spark, [(None, "a@b.cc (202) 555-0147"), (1, None)]), "spans"
    )
    result_df = find_personal_data(docs_df, train_tagger(invalid_df))
    assert rows(result_df, "spans") == [([("email", 0, 6, True)],), ([],)]
