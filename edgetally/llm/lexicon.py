"""Word log-odds ratios for toxic versus clean texts, with Dirichlet priors.

Words are lowercased runs of letters and digits. A word's prior is centred on its stem (its first
few letters) and a stem's prior on the whole corpus, so unseen spellings of a known insult still count.
The lexicon holds the terms that are significantly associated with toxic texts. All other words share
a slightly negative default score, which is what terminates a toxic span.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgetally.llm.arrays import offsets_to_row_indices
from edgetally.llm.tasks import Batches, split_batches_by_key, iter_text_batches
from edgetally.llm.words import Words, split_words
from edgetally.operators.lookups import join_lookup, join_materialized_lookup
from edgetally.operators.materialize import checkpointed, materialize_to_parquet

_IS_SEPARATOR = np.array(
    [byte < 128 and not chr(byte).isalnum() for byte in range(256)]
)
_EDGE_PUNCTUATION_PATTERN = r"^[^\pL\pN\pM]+|[^\pL\pN\pM]+$"
_STEM_LENGTH = 4
_STEM_MARKER = "*"
_ALL_DOCS_TERM = " "
_MIN_LOG_ODDS = 1.0
_CONTEXT_BITS = 64
_TERM_COUNT_COLUMNS = ["term", "fold", "toxic", "clean", "contexts"]


class Terms(NamedTuple):
    """Dictionary-encoded words: ``numbers`` indexes into the distinct ``spellings`` and their ``stems``."""

    words: Words
    numbers: np.ndarray
    spellings: pa.Array
    stems: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Terms":
        """Tokenize on non-alphanumeric ASCII and strip other punctuation, such as curly quotes, from word edges."""
        words = split_words(texts, _IS_SEPARATOR)
        raw = words.values.dictionary_encode()
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(raw.dictionary), _EDGE_PUNCTUATION_PATTERN, ""
        ).dictionary_encode()
        prefixes = pc.utf8_slice_codeunits(normalized.dictionary, 0, _STEM_LENGTH)
        stems = pc.binary_join_element_wise(prefixes, _STEM_MARKER, "")
        return cls(
            words,
            normalized.indices.take(raw.indices).to_numpy(),
            normalized.dictionary,
            stems,
        )


class Lexicon(NamedTuple):
    """Words and stems with their log-odds. An extra final score is the default for out-of-vocabulary words."""

    terms: pa.Array
    log_odds: np.ndarray

    def score(self, terms: Terms) -> np.ndarray:
        """Look up each word's log-odds, falling back to its stem and then to the default score."""
        indices = pc.coalesce(
            pc.index_in(terms.spellings, self.terms),
            pc.index_in(terms.stems, self.terms),
        )
        return self.log_odds[indices.fill_null(-1).to_numpy()][terms.numbers]


def fit_lexicons(
    examples: DataFrame, num_folds: int, max_terms: int, prior_weight: float
) -> list[Lexicon]:
    """Fit an out-of-fold lexicon per ``fold`` on ``text`` and ``toxic``, followed by one on all folds.

    Each keeps at most its ``max_terms`` most frequent terms. ``prior_weight`` is the prior's pseudo-count, in texts.
    """
    counts = materialize_to_parquet(_out_of_fold_counts(examples, num_folds))
    is_stem = F.col("term").endswith(_STEM_MARKER)
    totals = _compute_fold_totals(counts.where(~is_stem))
    totals_by_fold = {row.left_out: row for row in totals.collect()}
    terms = join_materialized_lookup(counts, totals, ["left_out"]).withColumn(
        "support", _effective_toxic_count()
    )
    stems = terms.where(is_stem & _is_significantly_toxic(prior_weight)).select(
        "left_out",
        F.col("term").alias("stem"),
        _posterior_toxic_rate(F.col("overall"), prior_weight).alias("stem_share"),
    )
    stem = F.when(
        ~is_stem, F.concat(F.substring("term", 1, _STEM_LENGTH), F.lit(_STEM_MARKER))
    )
    toxic_rate = _posterior_toxic_rate(
        F.coalesce("stem_share", "overall"), prior_weight
    )
    selected_terms = (
        join_lookup(terms.withColumn("stem", stem), stems, ["left_out", "stem"], "left")
        .where(F.col("stem_share").isNotNull() | _is_significantly_toxic(prior_weight))
        .select(
            "left_out",
            "term",
            "toxic",
            "clean",
            is_stem.alias("is_stem"),
            _log_odds(toxic_rate).alias("log_odds"),
        )
        .orderBy((F.col("toxic") + F.col("clean")).desc(), "term", "left_out")
        .limit(max_terms * (num_folds + 1))
        .toArrow()
    )

    def build_lexicon(fold: int) -> Lexicon:
        fold_terms = selected_terms.filter(pc.field("left_out") == fold)[:max_terms]
        words = fold_terms.filter(~pc.field("is_stem"))
        default_score = 0.0
        if len(fold_terms):
            toxic_oov_rate = 1 - words["toxic"].to_numpy().sum() / (
                totals_by_fold[fold].all_toxic + prior_weight
            )
            clean_oov_rate = 1 - words["clean"].to_numpy().sum() / (
                totals_by_fold[fold].all_clean + prior_weight
            )
            default_score = min(np.log(toxic_oov_rate / clean_oov_rate), 0.0)
        return Lexicon(
            fold_terms["term"].combine_chunks().cast(pa.string()),
            np.append(fold_terms["log_odds"].to_numpy(), default_score),
        )

    return [build_lexicon(fold) for fold in range(num_folds + 1)]


def iter_fold_batches(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield ``(fold, batch)`` pairs, where each batch holds texts from a single fold."""
    for batch in iter_text_batches(
        split_batches_by_key((batch.sort_by("fold") for batch in batches), "fold")
    ):
        yield batch["fold"][0].as_py(), batch


def _compute_fold_totals(counts: DataFrame) -> DataFrame:
    """Return the total counts and the baseline toxic rate of a neutral term for each fold that has both classes.

    The baseline is the word-level rate for a rare term and the text-level rate for a common one, so use the greater.
    """
    is_word = F.col("term") != _ALL_DOCS_TERM
    word_totals, text_totals = (
        [F.sum(F.when(condition, F.col(name))) for name in ("toxic", "clean")]
        for condition in (is_word, ~is_word)
    )
    baseline_rate = F.greatest(
        *[
            F.try_divide(toxic, toxic + clean)
            for toxic, clean in (word_totals, text_totals)
        ]
    )
    totals = counts.groupBy("left_out").agg(
        word_totals[0].alias("all_toxic"),
        word_totals[1].alias("all_clean"),
        baseline_rate.alias("overall"),
        F.count("*").alias("terms"),
    )
    return checkpointed(totals.where(F.least("all_toxic", "all_clean") > 0))


def _out_of_fold_counts(examples: DataFrame, num_folds: int) -> DataFrame:
    partial_counts = examples.mapInArrow(
        _count_terms, "term string, fold long, toxic long, clean long, contexts long"
    )

    def aggregate_other_folds(fold: int) -> Column:
        toxic, clean, contexts = (
            F.when(F.col("fold") != fold, F.col(name))
            for name in ("toxic", "clean", "contexts")
        )
        aggregates = (
            F.sum(toxic).alias("toxic"),
            F.sum(clean).alias("clean"),
            F.bit_or(contexts).alias("contexts"),
        )
        return F.struct(F.lit(fold).alias("left_out"), *aggregates)

    per_term = partial_counts.groupBy("term").agg(
        F.array(*map(aggregate_other_folds, range(num_folds + 1))).alias("counts")
    )
    return per_term.select("term", F.inline("counts")).dropna()


def _count_terms(batches: Batches) -> Batches:
    """Compute each term's toxic and clean document frequencies, and a bitmap of its contexts in toxic texts."""
    for fold, batch in iter_fold_batches(batches):
        terms, is_toxic = Terms.of(batch["text"]), np.asarray(batch["toxic"])
        row_indices = offsets_to_row_indices(terms.words.bounds)
        stems = terms.stems.dictionary_encode()
        context_bits = _context_bits(terms, row_indices)
        in_toxic_text = is_toxic[row_indices]
        stem_ids = stems.indices.to_numpy()[terms.numbers]
        for vocabulary, term_ids in (
            (terms.spellings, terms.numbers),
            (stems.dictionary, stem_ids),
        ):
            pair_terms, pair_rows = np.divmod(
                pd.unique(term_ids.astype(np.int64) * len(batch) + row_indices),
                len(batch),
            )
            toxic, clean = (
                np.bincount(pair_terms[mask[pair_rows]], minlength=len(vocabulary))
                for mask in (is_toxic, ~is_toxic)
            )
            contexts = np.zeros(len(vocabulary), np.int64)
            np.bitwise_or.at(
                contexts, term_ids[in_toxic_text], context_bits[in_toxic_text]
            )
            yield pa.record_batch(
                [vocabulary, np.full(len(vocabulary), fold), toxic, clean, contexts],
                _TERM_COUNT_COLUMNS,
            )
        yield pa.record_batch(
            [[_ALL_DOCS_TERM], [fold], [is_toxic.sum()], [(~is_toxic).sum()], [0]],
            _TERM_COUNT_COLUMNS,
        )


def _context_bits(terms: Terms, row_indices: np.ndarray) -> np.ndarray:
    """Return a single-bit mask for each word, chosen by hashing the previous and next words in the same text."""
    hashes = pd.util.hash_array(np.asarray(terms.spellings), categorize=False)[
        terms.numbers
    ]
    contexts = np.zeros(len(hashes), np.uint64)
    is_same_text = row_indices[1:] == row_indices[:-1]
    contexts[1:] += hashes[:-1] * is_same_text
    contexts[:-1] += (hashes[1:] >> np.uint64(32)) * is_same_text
    return (np.uint64(1) << contexts % np.uint64(_CONTEXT_BITS)).view(np.int64)


def _effective_toxic_count() -> Column:
    """Return a term's toxic document frequency, capped at its number of distinct contexts in toxic texts.

    Without the cap, many near-duplicates of one toxic text would make all of its harmless words look toxic.
    Distinct contexts are estimated by linear counting, so no cap applies once the bitmap is saturated.
    """
    distinct_contexts = -_CONTEXT_BITS * F.log(
        1 - F.bit_count("contexts") / _CONTEXT_BITS
    )
    return F.least(F.col("toxic"), distinct_contexts)


def _posterior_toxic_rate(prior_rate: Column, prior_weight: float) -> Column:
    """Return the posterior mean toxic rate of the texts that contain a term."""
    return (F.col("support") + prior_weight * prior_rate) / (
        F.col("support") + F.col("clean") + prior_weight
    )


def _log_odds(rate: Column) -> Column:
    return F.log(rate / F.greatest(1 - rate, F.lit(1e-12))) - F.log(
        F.col("overall") / (1 - F.col("overall"))
    )


def _is_significantly_toxic(prior_weight: float) -> Column:
    """Check that a term's log-odds are high and significant (at most one expected false positive, by the Chernoff bound)."""
    num_texts = F.col("support") + F.col("clean")
    class_stats = (
        (F.col("support"), F.col("overall")),
        (F.col("clean"), 1 - F.col("overall")),
    )
    log_likelihood_ratio = sum(
        F.zeroifnull(observed * F.log(F.try_divide(observed, num_texts * rate)))
        for observed, rate in class_stats
    )
    has_high_log_odds = (
        _log_odds(_posterior_toxic_rate(F.col("overall"), prior_weight))
        >= _MIN_LOG_ODDS
    )
    return has_high_log_odds & (log_likelihood_ratio >= F.log("terms"))
