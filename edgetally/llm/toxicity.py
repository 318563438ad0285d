"""Detect toxic passages, and score each text by how unlikely its passages would be in clean text.

Each word has a log-odds score (see ``lexicon``). A passage is a maximal-scoring segment of a text,
so a few insults are detected regardless of how much harmless text surrounds them. In a clean text of n words,
passages scoring at least s are rare events with an expected count of ``rate * n * exp(-decay * s)``,
so the top score follows an extreme value distribution (Karlin and Altschul, 1990). This gives each passage a
p-value. A text's evidence is the sum of its negative log p-values, which logistic regression maps to a probability.
"""

import math
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgetally.llm.arrays import lengths_to_offsets, get_byte_buffers, list_array
from edgetally.llm.lexicon import Lexicon, Terms, fit_lexicons, iter_fold_batches
from edgetally.llm.samples import bounded_sample
from edgetally.llm.segments import find_maximal_segments
from edgetally.llm.tasks import (
    Batches,
    Columns,
    WorkerSingleton,
    map_texts,
    sanitize_text,
)
from edgetally.llm.words import byte_to_char_offsets
from edgetally.operators.lookups import join_lookup
from edgetally.operators.materialize import checkpointed

_FOLDS = 3
_SCAN_SCHEMA = (
    "n_words long, passages array<struct<start: long, end: long, log_odds: double>>"
)

# Pseudo-observations (evidence, toxic count, clean count) that regularize the logistic regression. They keep
# the coefficients finite under perfect separation, and the slope positive when there are few or no labels.
_PRIOR_EXAMPLES = ((0.0, 0.1, 1.0), (20.0, 1.0, 0.1))
_NEWTON_STEPS = 200

# Prevents a single mislabelled text from shifting the null distribution so far that no passage is significant.
_MAX_SHIFT = 5.0


class ToxicityModel(NamedTuple):
    """The lexicon, the null distribution of passage scores, and the logistic regression on log(1 + evidence)."""

    lexicon: Lexicon
    rate: float
    decay: float
    intercept: float
    slope: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 500_000,
    lexicon_size: int = 100_000,
    prior_weight: float = 2.0,
) -> ToxicityModel:
    """Fit a model on the full ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    At most ``max_examples`` labelled ids are sampled by hash. The null distribution and logistic regression
    are fitted on out-of-fold scores, so no text is scored by a lexicon trained on it or its duplicates.

    Other labels and null ids are ignored, and an id with conflicting labels is treated as toxic. Unless
    both classes have examples, the lexicon is empty and all texts get the same score.
    """
    valid_labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .filter(F.col("toxic").isin(0, 1))
        .dropna()
    )
    valid_labels = checkpointed(
        valid_labels.groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic"))
    )
    sampled_labels = bounded_sample(
        valid_labels, valid_labels.count(), max_examples, F.xxhash64("doc_id")
    )
    examples = join_lookup(
        docs.select("doc_id", sanitize_text()), sampled_labels, ["doc_id"]
    ).select("text", "toxic", F.pmod(F.xxhash64("text"), F.lit(_FOLDS)).alias("fold"))
    *out_of_fold_lexicons, lexicon = fit_lexicons(
        examples, _FOLDS, lexicon_size, prior_weight
    )
    broadcast_lexicons = WorkerSingleton(
        docs.sparkSession, lambda: out_of_fold_lexicons
    )

    def scan_out_of_fold(batches: Batches) -> Batches:
        for fold, batch in iter_fold_batches(batches):
            yield pa.record_batch(
                {
                    "toxic": batch["toxic"],
                    **_scan_passages(batch["text"], broadcast_lexicons()[fold]),
                }
            )

    scanned = checkpointed(
        examples.mapInArrow(scan_out_of_fold, f"toxic boolean, {_SCAN_SCHEMA}")
    )
    rate, decay = _fit_null_distribution(scanned.filter(~F.col("toxic")))
    return ToxicityModel(
        lexicon,
        rate,
        decay,
        *_fit_logistic_regression(scanned.select("toxic", _evidence(rate, decay))),
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    significance: float = 0.05,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Score each row's full ``text`` for toxicity without a shuffle, returning the ``keep`` columns plus:

    * ``n_words``, ``evidence`` and ``score`` (the probability that the text is toxic).
    * ``passages``: every passage whose ``p_value`` is at most ``significance``, with its ``log_odds``
      and its ``start`` and ``end`` offsets in code points.

    These replace ``keep`` columns of the same name. Null or empty text has zero evidence and gets the lowest
    score. The score depends only on the text, so duplicate rows get equal scores.
    """
    lexicon = model.lexicon
    broadcast_lexicon = WorkerSingleton(docs.sparkSession, lambda: lexicon)
    scanned = map_texts(
        docs,
        lambda texts: _scan_passages(texts, broadcast_lexicon()),
        _SCAN_SCHEMA,
        keep,
    )

    def with_p_value(passage: Column) -> Column:
        return passage.withField(
            "p_value", F.exp(_log_p_value(passage, model.rate, model.decay))
        )

    return (
        scanned.withColumn("evidence", _evidence(model.rate, model.decay))
        .withColumn(
            "score",
            1 / (1 + F.exp(-model.intercept - model.slope * F.log1p("evidence"))),
        )
        .withColumn(
            "passages",
            F.filter(
                F.transform("passages", with_p_value),
                lambda passage: passage.p_value <= significance,
            ),
        )
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``, preserving all input columns."""
    scored = score_toxicity(
        docs.select(F.struct("*").alias("row"), "text"), model, keep=["row"]
    )
    return scored.filter(F.col("score") < threshold).select("row.*")


def _scan_passages(texts: pa.Array, lexicon: Lexicon) -> Columns:
    terms = Terms.of(texts)
    words, scores = terms.words, lexicon.score(terms)
    positive_indices = np.flatnonzero(scores > 0)
    spans = []
    passage_scores = []
    passage_counts = np.zeros(len(texts), np.int64)
    for text_index, (start, stop) in enumerate(
        pairwise(np.searchsorted(positive_indices, words.bounds).tolist())
    ):
        if start < stop:
            word_indices, text_start = (
                positive_indices[start:stop],
                words.bounds[text_index],
            )
            prefix_sums = np.cumsum(scores[text_start : word_indices[-1] + 1])[
                word_indices - text_start
            ]
            segments = find_maximal_segments(
                (prefix_sums - scores[word_indices]).tolist(), prefix_sums.tolist()
            )
            spans += [
                (word_indices[segment.first], word_indices[segment.last])
                for segment in segments
            ]
            passage_scores += [segment.score for segment in segments]
            passage_counts[text_index] = len(segments)

    data, text_offsets = get_byte_buffers(texts)
    first_words, last_words = np.array(spans, np.int64).reshape(-1, 2).T
    byte_offsets = np.array(
        [
            words.starts[first_words],
            words.ends[last_words],
            np.repeat(text_offsets[:-1], passage_counts),
        ]
    )
    starts, ends, base_offsets = byte_to_char_offsets(data, byte_offsets)
    fields = [
        starts - base_offsets,
        ends - base_offsets,
        np.array(passage_scores, float),
    ]
    passages = pa.StructArray.from_arrays(fields, ["start", "end", "log_odds"])
    return {
        "n_words": np.diff(words.bounds),
        "passages": list_array(passages, lengths_to_offsets(passage_counts)),
    }


def _log_p_value(passage: Column, rate: float, decay: float) -> Column:
    """Return the log probability that a clean text of the same length has a passage scoring at least as high."""
    log_expected = F.log(rate * F.col("n_words")) - decay * passage["log_odds"]
    return F.when(log_expected < -30, log_expected).otherwise(
        F.log(-F.expm1(-F.exp(log_expected)))
    )


def _evidence(rate: float, decay: float) -> Column:
    total = F.aggregate(
        "passages",
        F.lit(0.0),
        lambda acc, passage: acc - _log_p_value(passage, rate, decay),
    )
    return total.alias("evidence")


def _fit_null_distribution(clean_examples: DataFrame) -> tuple[float, float]:
    """Fit a shifted exponential to clean passage scores by the method of moments, returning its rate and decay.

    The decay is capped at 1, the exact value for true log-odds of independent words. Add-one smoothing
    of the passage count keeps the rate above zero.
    """
    word_count = clean_examples.agg(F.zeroifnull(F.sum("n_words"))).first()[0]
    scores = clean_examples.select(F.explode("passages.log_odds").alias("score"))
    # Round away floating-point differences caused by task merge order, so that reruns give identical results.
    moments = [F.round(moment("score"), 6) for moment in (F.mean, F.stddev)]
    passage_count, mean, stddev = scores.agg(F.count("*"), *moments).first()
    scale = max(stddev or 1.0, 1.0)
    return (passage_count + 1) / (word_count + 1) * math.exp(
        min((mean or scale) / scale - 1, _MAX_SHIFT)
    ), 1 / scale


def _fit_logistic_regression(examples: DataFrame) -> tuple[float, float]:
    """Fit a logistic regression to class counts in narrow evidence bins, returning its intercept and slope."""
    evidence_bin = F.round(F.log1p("evidence"), 2)
    bins = sorted(
        examples.groupBy(evidence_bin)
        .agg(F.count_if("toxic"), F.count_if(~F.col("toxic")))
        .collect()
    )
    prior_bins = [
        (math.log1p(evidence), *counts) for evidence, *counts in _PRIOR_EXAMPLES
    ]
    log_evidence, n_toxic, n_clean = np.array([*bins, *prior_bins]).T
    design = np.column_stack([np.ones(len(log_evidence)), log_evidence])
    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probabilities = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (
            design.T * (n_toxic + n_clean) * probabilities * (1 - probabilities)
        ) @ design
        step = np.linalg.solve(
            hessian + 1e-9 * np.eye(2),
            design.T @ (n_toxic - (n_toxic + n_clean) * probabilities),
        )
        weights += step / max(1.0, np.abs(step).max())
    return float(weights[0]), float(weights[1])
