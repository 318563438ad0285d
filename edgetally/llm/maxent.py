"""Score texts with a hashed maximum-entropy language model trained on the whole corpus.

A text is tokenized into ASCII-lowercased words followed by one end token. Token counts are exact.
The most frequent words form the model's vocabulary. Out-of-vocabulary words are predicted as a single
class, whose probability is split in proportion to their counts. Those counts stay in a distributed table.
"""

import math
from contextlib import closing
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgetally.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    get_byte_buffers,
    list_array,
    offsets_to_row_indices,
)
from edgetally.llm.class_softmax import NUM_OUTCOMES, ClassSoftmax, Features
from edgetally.llm.tasks import (
    Batches,
    Columns,
    WorkerSingleton,
    map_texts,
    split_batches_by_key,
    limit_arrow_batch_size,
    iter_text_batches,
    sanitize_text,
)
from edgetally.llm.words import Words, split_words
from edgetally.operators.lookups import join_materialized_lookup
from edgetally.operators.materialize import materialize_to_parquet
from edgetally.operators.ordered import log_scale_bucket

# Trigrams are too sparse to predict individual words, so they only predict classes.
NGRAM_AND_SKIP_FEATURES = Features(
    of_class=[(1,), (1, 2), (2,), (3,)], of_word=[(1,), (2,)]
)

# Additive smoothing for every token count, including one extra token that represents unseen words.
SMOOTHING = 0.1

_END_TOKEN = ""
_MAX_VOCABULARY_WORD_LENGTH = 64
_TOKENS_PER_LEARNER = 4_000_000
_ROWS_PER_BLOCK = 256


class Vocabulary(NamedTuple):
    """The end token and frequent words, with their counts. All rare words share the token ID ``len(words)``."""

    words: pa.Array
    counts: np.ndarray

    def number(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs and per-text offsets, with an end token appended to each text."""
        token_ids = (
            pc.index_in(words.values, self.words).fill_null(len(self.words)).to_numpy()
        )
        return np.insert(token_ids, words.bounds[1:], 0), words.bounds + np.arange(
            len(words.bounds)
        )


class LanguageModel(NamedTuple):
    """A trained model. ``mass`` is the sum of all smoothed counts."""

    counts: DataFrame
    train_tokens: int
    mass: float
    vocabulary: Vocabulary
    softmax: ClassSoftmax


def train_language_model(
    docs: DataFrame,
    features: Features = NGRAM_AND_SKIP_FEATURES,
    vocabulary_size: int = 2**18,
    hash_bits: int = 18,
    updates: int = 3,
    learning_rate: float = 0.3,
) -> LanguageModel:
    """Train on every token of ``text`` in ``updates`` steps, assigning rows to steps by a hash of ``doc_id``.

    In each step every task runs AdaGrad on its rows, starting from the shared weights, and the weight
    deltas are averaged in a shuffle. Only the vocabulary, of at most ``vocabulary_size`` short words,
    and the ``2 ** hash_bits`` weight rows are ever collected or broadcast. The weights vary slightly
    with the input partitioning; the counts do not.

    A null text is treated as empty and has only the end token. Duplicate rows are each counted. A model
    trained on empty input assigns probability 1 to every text.
    """
    texts = docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(updates)).alias("update"), sanitize_text()
    )
    partial_counts = texts.select("text").mapInArrow(
        _count_tokens, "word string, count long"
    )
    with limit_arrow_batch_size(docs.sparkSession):
        counts = materialize_to_parquet(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
    num_tokens, num_distinct = counts.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()
    mass = num_tokens + SMOOTHING * (num_distinct + 1)

    vocabulary = _build_vocabulary(counts, vocabulary_size)
    smoothed_counts = vocabulary.counts + SMOOTHING
    softmax = ClassSoftmax.untrained(
        np.append(smoothed_counts, max(mass - smoothed_counts.sum(), SMOOTHING)),
        features,
        hash_bits,
    )
    # Each learner shuffles a full table of weight deltas, so give it enough text to amortize that cost.
    num_learners = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_tokens / updates / _TOKENS_PER_LEARNER),
    )
    for step in range(updates):
        step_texts = (
            texts.filter(F.col("update") == step).select("text").coalesce(num_learners)
        )
        _run_training_step(softmax, vocabulary, step_texts, learning_rate)
    return LanguageModel(counts, num_tokens, mass, vocabulary, softmax)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id`` and the log-likelihood of its full ``text``.

    * ``n_tokens`` and ``n_known``: the number of tokens, and how many of them occur in the training data.
    * ``base_score``: the log10 probability under the smoothed unigram baseline.
    * ``score``: the log10 probability under the model. Both cover the same outcomes, so they are comparable.

    A null text is treated as empty. Rows with a null or duplicate ID are scored independently, like any other.
    """
    vocabulary = model.vocabulary
    softmax = model.softmax
    shared_model = WorkerSingleton(docs.sparkSession, lambda: (vocabulary, softmax))
    schema = "n_tokens long, n_frequent long, log_counts double, gain double, rare_words array<string>"
    scored = map_texts(
        docs,
        lambda texts: _score_in_vocabulary(texts, *shared_model()),
        schema,
        ["doc_id"],
    )
    with limit_arrow_batch_size(docs.sparkSession), closing(shared_model):
        scored = materialize_to_parquet(
            scored.withColumn("row", F.monotonically_increasing_id())
        )

    rare_words = scored.select("row", F.explode("rare_words").alias("word"))
    rare_word_stats = (
        join_materialized_lookup(rare_words, model.counts, ["word"], "left")
        .groupBy("row")
        .agg(
            F.count("count").alias("n_rare"),
            F.sum(F.log10(F.zeroifnull("count") + SMOOTHING)).alias("log_rare"),
        )
    )
    base_score = (
        F.col("log_counts")
        + F.zeroifnull("log_rare")
        - F.col("n_tokens") * math.log10(model.mass)
    )
    return scored.join(rare_word_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + F.zeroifnull("n_rare")).alias("n_known"),
        base_score.alias("base_score"),
        (base_score + F.col("gain")).alias("score"),
    )


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts))


def _count_tokens(batches: Batches) -> Batches:
    for batch in iter_text_batches(batches):
        words, counts = _tokenize(batch["text"]).values.value_counts().flatten()
        yield pa.record_batch({"word": words, "count": counts})
        yield pa.record_batch({"word": [_END_TOKEN], "count": [len(batch)]})


def _build_vocabulary(counts: DataFrame, max_words: int) -> Vocabulary:
    """Select the highest frequency buckets that fit entirely within ``max_words``, and sort their words by suffix.

    Word classes are ranges of that order. Suffixes correlate with language and part of speech, which context can predict.
    """
    words = counts.filter(
        F.octet_length("word").between(1, _MAX_VOCABULARY_WORD_LENGTH)
    )
    bucket = log_scale_bucket(F.col("count"))
    buckets = sorted(words.groupBy(bucket).count().collect(), reverse=True)
    top_buckets = [
        bucket_id
        for (bucket_id, _), total in zip(
            buckets, np.cumsum([size for _, size in buckets])
        )
        if total <= max_words
    ]
    frequent_words = words.filter(
        bucket >= top_buckets[-1] if top_buckets else F.lit(False)
    )
    entries = frequent_words.union(counts.filter(F.col("word") == _END_TOKEN)).toArrow()
    if not len(entries):
        return Vocabulary(pa.array([_END_TOKEN]), np.zeros(1, np.int64))
    entries = entries.take(
        pc.sort_indices(pc.binary_reverse(entries["word"].cast(pa.binary())))
    )
    return Vocabulary(
        entries["word"].combine_chunks().cast(pa.string()), entries["count"].to_numpy()
    )


def _run_training_step(
    softmax: ClassSoftmax,
    vocabulary: Vocabulary,
    texts: DataFrame,
    learning_rate: float,
) -> None:
    """Train per partition, then update ``softmax`` in place with the mean delta, weighted by squared gradients."""
    shared_model = WorkerSingleton(texts.sparkSession, lambda: (vocabulary, softmax))
    block_offsets = np.append(
        np.arange(0, len(softmax.weights), _ROWS_PER_BLOCK), len(softmax.weights)
    )

    def train_partition(batches: Batches) -> Batches:
        worker_vocabulary, initial_model = shared_model()
        learner = initial_model.copy()
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for batch in iter_text_batches(batches):
            learner.learn(
                *worker_vocabulary.number(_tokenize(batch["text"])), learning_rate, rng
            )
        if (squared_grads := learner.squares - initial_model.squares).any():
            yield _pack_weight_deltas(
                block_offsets, learner.weights - initial_model.weights, squared_grads
            )

    schema = "first_row long, changes binary, squares binary"
    averaged_deltas = (
        texts.mapInArrow(train_partition, schema)
        .repartition("first_row")
        .mapInArrow(_average_weight_deltas, schema)
    )
    with limit_arrow_batch_size(texts.sparkSession), closing(shared_model):
        blocks = averaged_deltas.collect()
    for first_row, delta_bytes, squared_grad_bytes in blocks:
        block_squared_grads = np.frombuffer(squared_grad_bytes, np.float32)
        softmax.weights[
            first_row : first_row + len(block_squared_grads)
        ] += np.frombuffer(delta_bytes, np.float16).reshape(-1, NUM_OUTCOMES)
        softmax.squares[
            first_row : first_row + len(block_squared_grads)
        ] += block_squared_grads


def _pack_weight_deltas(
    block_offsets: np.ndarray, deltas: np.ndarray, squared_grads: np.ndarray
) -> pa.RecordBatch:
    offsets = block_offsets - block_offsets[0]
    return pa.record_batch(
        {
            "first_row": block_offsets[:-1],
            "changes": binary_array(
                deltas.astype(np.float16).ravel(), offsets * NUM_OUTCOMES
            ),
            "squares": binary_array(squared_grads.astype(np.float32), offsets),
        }
    )


def _average_weight_deltas(batches: Batches) -> Batches:
    """Compute each block's weighted mean delta from running sums, so memory is independent of the learner count."""
    weighted_delta_sums, squared_grad_sums = {}, {}
    for group in split_batches_by_key(batches, "first_row"):
        first_row = group["first_row"][0].as_py()
        squared_grads = (
            get_byte_buffers(group["squares"])[0]
            .view(np.float32)
            .reshape(len(group), -1, 1)
            .astype(np.float64)
        )
        deltas = (
            get_byte_buffers(group["changes"])[0]
            .view(np.float16)
            .reshape(len(group), -1, NUM_OUTCOMES)
        )
        weighted_delta_sums[first_row] = weighted_delta_sums.get(first_row, 0) + (
            deltas * squared_grads
        ).sum(axis=0)
        squared_grad_sums[first_row] = squared_grad_sums.get(
            first_row, 0
        ) + squared_grads.sum(axis=0)
    for first_row, squared_grads in squared_grad_sums.items():
        deltas = weighted_delta_sums[first_row] / np.where(
            squared_grads > 0, squared_grads, 1
        )
        yield _pack_weight_deltas(
            np.array([first_row, first_row + len(squared_grads)]),
            deltas,
            squared_grads.ravel(),
        )


def _score_in_vocabulary(
    texts: pa.Array, vocabulary: Vocabulary, softmax: ClassSoftmax
) -> Columns:
    """Compute the score components that need only vocabulary counts, and list the out-of-vocabulary words."""
    words = _tokenize(texts)
    token_ids, offsets = vocabulary.number(words)
    counts = np.append(vocabulary.counts, 0)[token_ids]
    row_indices = offsets_to_row_indices(offsets)
    is_rare = token_ids == len(vocabulary.words)
    rare_words = words.values.filter(np.delete(is_rare, offsets[1:] - 1))
    return {
        "n_tokens": np.diff(offsets),
        "n_frequent": np.bincount(row_indices[counts > 0], minlength=len(texts)),
        "log_counts": np.add.reduceat(
            np.where(is_rare, 0, np.log10(counts + SMOOTHING)), offsets[:-1]
        ),
        "gain": softmax.gains(token_ids, offsets),
        "rare_words": list_array(
            rare_words,
            lengths_to_offsets(np.bincount(row_indices[is_rare], minlength=len(texts))),
        ),
    }
