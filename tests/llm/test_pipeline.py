"""Test the pipeline end to end, and each stage on edge-case and empty input."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from edgetally.llm import byte_bpe, queries
from tests.comparison import rows
from tests.llm.corpus import make_edge_case_rows, documents
from tests.llm.test_simhash import brute_force_clusters

STAGES = dict(corpus_pipeline.STAGES)


def test_token_ids_reflect_filtering_deduplication_and_mixing(spark, medium_warehouse):
    docs_df = queries.load(spark, medium_warehouse, "documents")
    non_toxic_df = docs_df.join(
        queries.toxicity_scores(spark, medium_warehouse).filter("predicted = 0"),
        "doc_id",
    )
    texts = dict(rows(non_toxic_df, "doc_id", "text"))
    canonical_ids = {
        canonical_id for _, _, canonical_id in brute_force_clusters(list(texts.items()))
    }
    mixture = queries.plan_source_mixture(
        docs_df.filter(F.col("doc_id").isin(canonical_ids))
    )
    copies = dict(rows(mixture.selection(), "doc_id", "copies"))
    assert docs_df.count() > len(texts) > len(canonical_ids) and set(
        copies.values()
    ) == {0, 1, 2}

    decoded_df = byte_bpe.decode(
        corpus_pipeline.run(spark, medium_warehouse),
        queries.load_byte_level_tokenizer(),
    )
    expected = Counter(
        {(doc_id, texts[doc_id]): count for doc_id, count in copies.items()}
    )
    assert Counter(rows(decoded_df, "doc_id", "text")) == expected


# Four edge-case rows have no words, and one row is a duplicate.
@pytest.mark.parametrize("name, dropped", list(zip(STAGES, [0, 4, 4, 0])))
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, small_warehouse, name, dropped
):
    docs_df = documents(spark, make_edge_case_rows()).withColumn(
        "source", F.lit(None).cast("string")
    )
    result_df = STAGES[name](spark, docs_df, small_warehouse)
    assert result_df.count() == len(make_edge_case_rows()) - dropped
    assert result_df.dtypes == docs_df.dtypes or name == "byte_level_bpe"
    assert STAGES[name](spark, docs_df.limit(0), small_warehouse).isEmpty()


def test_empty_corpus_returns_no_token_ids(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
