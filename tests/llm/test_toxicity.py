"""Test toxic passage detection against brute force, and the classifier on held-out texts.

The texts are synthetic: words that begin with "grrr" or "bleh" are placeholders for insults.
"""

import random
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st

from edgetally.llm.segments import find_maximal_segments
from edgetally.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.comparison import assert_rows, rows
from tests.llm.corpus import make_edge_case_rows, documents, generate_words, table

INSULTS = ["grrrk", "grrrz", "grrrp", "blehx"]
LABELS_SCHEMA = "doc_id long, toxic int"


def reference_maximal_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Find the highest-scoring segment, preferring the shortest on ties, then recurse to its left and right."""
    spans = [
        (start, stop)
        for start in range(len(scores))
        for stop in range(start + 1, len(scores) + 1)
    ]
    best_score, _, start, stop = max(
        ((sum(scores[a:b]), a - b, a, b) for a, b in spans), default=(0, 0, 0, 0)
    )
    if best_score <= 0:
        return []
    segment = (offset + start, offset + stop - 1, best_score)
    return [
        *reference_maximal_segments(scores[:start], offset),
        segment,
        *reference_maximal_segments(scores[stop:], offset + stop),
    ]


def text(rng: random.Random, is_toxic: bool) -> str:
    words = generate_words(rng, rng.randrange(20, 200), 3000)
    for _ in range(3 * is_toxic):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    examples = [(text(rng, i % 8 == 0), int(i % 8 == 0)) for i in range(600)]
    examples += [
        (f"w1 harmless bystander w2 grrrk w3 blehx w4 copy{i}", 1) for i in range(200)
    ]
    docs_df = documents(
        spark, [*enumerate(example for example, _ in examples), *make_edge_case_rows()]
    )
    labels = [
        *enumerate(label for _, label in examples),
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (1000, 0),
        (1002, 1),
    ]
    return fit_toxicity(docs_df, table(spark, labels, LABELS_SCHEMA))


@given(st.lists(st.integers(-5, 5), max_size=18))
def test_scan_finds_all_maximal_segments(scores):
    prefix_sums = [0, *accumulate(scores)]
    positive_idx = [i for i, score in enumerate(scores) if score > 0]
    segments = find_maximal_segments(
        [prefix_sums[i] for i in positive_idx],
        [prefix_sums[i + 1] for i in positive_idx],
    )
    assert [
        (positive_idx[seg.first], positive_idx[seg.last], seg.score) for seg in segments
    ] == reference_maximal_segments(scores)


def test_scan_runs_in_linear_time_when_no_segments_merge():
    decreasing_sums = range(0, -200_000, -1)
    assert len(
        find_maximal_segments(decreasing_sums, [total + 1 for total in decreasing_sums])
    ) == len(decreasing_sums)


def test_classifies_held_out_texts(spark, model):
    rng = random.Random(2)
    held_out_df = documents(spark, [(i, text(rng, i % 5 == 0)) for i in range(300)])
    scores = rows(score_toxicity(held_out_df, model), "doc_id", "score")
    assert {doc_id for doc_id, score in scores if score >= 0.5} == set(range(0, 300, 5))


def test_locates_all_toxic_passages_in_long_text(spark, model):
    filler = " ".join(generate_words(random.Random(3), 10_000))
    long_text = (
        f"é😀 {filler} GRRRK, w1 grrrz blehx! {filler} “blehx” grrrnew grrrp grrrk"
    )
    [(score, passages)] = rows(
        score_toxicity(documents(spark, [(1, long_text)]), model), "score", "passages"
    )
    assert score > 0.5
    assert [long_text[passage["start"] : passage["end"]] for passage in passages] == [
        "GRRRK, w1 grrrz blehx",
        "“blehx” grrrnew grrrp grrrk",
    ]


def test_passage_evidence_decreases_with_text_length(spark, model):
    texts = [(length, "grrrk " + "w1 " * length) for length in (10, 1000, 100_000)]
    evidence = [
        row[0]
        for row in rows(
            score_toxicity(documents(spark, texts), model).orderBy("doc_id"), "evidence"
        )
    ]
    assert evidence[0] > evidence[1] > evidence[2] > 0


def test_drop_toxic_keeps_edge_case_rows_and_benign_words_from_toxic_duplicates(
    spark, model
):
    non_toxic_rows = [*make_edge_case_rows(), (1, "harmless bystander")]
    docs_df = documents(
        spark, [*non_toxic_rows, (None, "grrrk grrrz blehx"), (1, "blehx grrrp grrrp")]
    )
    assert drop_toxic(docs_df, model).dtypes == docs_df.dtypes
    assert_rows(drop_toxic(docs_df, model).select("doc_id", "text"), non_toxic_rows)
    assert drop_toxic(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(1003, 0), (1004, 0)]])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, labels):
    docs_df = documents(spark, make_edge_case_rows())
    [(score,)] = set(
        rows(
            score_toxicity(
                docs_df, fit_toxicity(docs_df, table(spark, labels, LABELS_SCHEMA))
            ),
            "score",
        )
    )
    assert 0 < score < 0.5
