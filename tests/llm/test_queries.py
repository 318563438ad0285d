"""Test the queries on the sample corpus and on an empty corpus."""

import hashlib
import zlib
from collections import Counter
from itertools import accumulate, cycle

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from edgetally.llm import queries
from edgetally.llm.tokenizing import resolve_tokenizer_path
from edgetally.sources.warehouse import table_path
from tests.comparison import assert_rows, rows
from tests.llm.corpus import TABLES, tokenize
from tests.llm.test_byte_bpe import build_tiktoken_encoding
from tests.llm.test_maxent import unigram_scores
from tests.llm.test_neighbours import brute_force_neighbours
from tests.llm.test_simhash import brute_force_clusters

ALL_QUERIES = [
    queries.language_model_scores,
    queries.archived_pages,
    queries.stored_token_ids,
    queries.embedding_duplicates,
    queries.toxicity_scores,
    queries.simhash_duplicates,
    queries.nearest_embeddings,
    queries.url_verdicts,
    queries.byte_level_round_trip,
    queries.mixed_sources,
]


def read(corpus_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return sorted(
        zip(
            *pq.read_table(table_path(corpus_dir, table_name), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def texts(medium_warehouse) -> list[tuple]:
    return read(medium_warehouse, "documents", "doc_id", "text")


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_empty_corpus_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).isEmpty()


@pytest.mark.parametrize(
    "file", sorted(queries.SQL_DIR.glob("*.sql")), ids=lambda file: file.stem
)
def test_query_matches_reference_sql(spark, corpus_with_copies, file):
    with duckdb.connect() as connection:
        for table_name in TABLES:
            connection.read_parquet(
                table_path(corpus_with_copies, table_name)
            ).create_view(table_name)
        expected = connection.sql(file.read_text())
        result_df = getattr(queries, file.stem)(spark, corpus_with_copies)
        assert result_df.columns == expected.columns
        assert_rows(result_df, expected.fetchall())


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, medium_warehouse, texts
):
    actual = rows(queries.language_model_scores(spark, medium_warehouse))
    train_rows = [row for row in texts if zlib.crc32(str(row[0]).encode()) % 10]
    assert_rows(
        [(row[0], row[2], row[3], row[5]) for row in actual],
        unigram_scores(train_rows, texts),
    )
    assert {row[4] for row in actual} == {sum(row[2] for row in actual if not row[1])}
    assert np.median([(row[6] - row[5]) / row[2] for row in actual if row[1]]) > 0.1


def test_stored_token_ids_match_tokenizer(spark, medium_warehouse, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    ids = [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4")
        for _, text in texts
    ]
    expected = zip(
        [row[0] for row in texts],
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(zlib.crc32, ids),
    )
    assert_rows(queries.stored_token_ids(spark, medium_warehouse), expected)


def test_byte_level_digests_match_tiktoken(spark, medium_warehouse, texts):
    encoding = build_tiktoken_encoding("byte_bpe_50k.tiktoken")
    expected = []
    for doc_id, text in texts:
        ids = encoding.encode_ordinary(text)
        digests = [
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        ]
        expected.append((doc_id, len(ids), *digests, len(text)))
    assert_rows(queries.byte_level_round_trip(spark, medium_warehouse), expected)


def test_simhash_clusters_match_brute_force(spark, medium_warehouse, texts):
    expected = [
        (doc_id, f"{simhash % 2**64:016x}", canonical_id)
        for doc_id, simhash, canonical_id in brute_force_clusters(texts)
    ]
    assert_rows(queries.simhash_duplicates(spark, medium_warehouse), expected)


def test_toxicity_recall_and_specificity_on_held_out_documents(spark, large_warehouse):
    labels = dict(read(large_warehouse, "labels", "doc_id", "toxic"))
    predictions = rows(
        queries.toxicity_scores(spark, large_warehouse).filter("held_out"),
        "doc_id",
        "predicted",
    )
    confusion_matrix = Counter(
        (labels[doc_id], predicted)
        for doc_id, predicted in predictions
        if doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 99 * confusion_matrix[0, 1]
    )


def test_nearest_neighbour_recall_is_at_least_90_percent(spark, large_warehouse):
    vectors = read(large_warehouse, "embeddings", "vec_id", "embedding")
    ground_truth = {
        (row[0], row[2]) for row in brute_force_neighbours(vectors, every=100)
    }
    actual = rows(
        queries.nearest_embeddings(spark, large_warehouse), "query_id", "vec_id"
    )
    assert len(actual) == len(ground_truth) and len(
        ground_truth.intersection(actual)
    ) >= 0.9 * len(ground_truth)


def test_source_word_counts_are_proportional_to_weights(spark, medium_warehouse, texts):
    actual = rows(queries.mixed_sources(spark, medium_warehouse))
    assert_rows(
        [row[:2] for row in actual],
        [(doc_id, len(tokenize(text))) for doc_id, text in texts],
    )
    sources = sorted(
        {(source, size, target) for _, _, size, target, _, source, _ in actual}
    )
    ratios = [
        target / weight
        for (_, size, target), weight in zip(sources, cycle([5, 2, 1]))
        if target < 3 * size
    ]
    assert max(ratios) == pytest.approx(min(ratios))
    assert sum(target for _, _, target in sources) == pytest.approx(
        sum(row[1] for row in actual)
    )
    for source, _, target in sources:
        assert sum(row[4] for row in actual if row[5] == source) == pytest.approx(
            target, rel=0.02
        )
