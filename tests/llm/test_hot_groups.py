"""Data skew tests: no task may read the bulk of the rows when half are duplicates or share a source or host.

Adaptive query execution and broadcasts of large tables are disabled, so the query plans
themselves must handle the skew.
"""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from edgetally.llm.embedding_dedup import cluster_embeddings
from edgetally.llm.mixing import plan_mixture
from edgetally.llm.neighbours import build_index, nearest_neighbours
from edgetally.llm.simhash import drop_near_duplicates
from edgetally.llm.token_frames import write_token_frames
from edgetally.llm.tokenizing import resolve_tokenizer_path
from edgetally.llm.url_filter import Rule, filter_urls
from edgetally.llm.warc import chunk_pages
from edgetally.operators import lookups, materialize
from edgetally.session import session_settings
from tests.event_log import max_task_shuffle_rows

ROWS = 30_000

OPERATORS = {
    "archives": chunk_pages,
    "mixing": lambda df: plan_mixture(
        df, F.array("source"), {"hot": 1, "1": 1}, 0.3
    ).apply(df),
    "neighbours": lambda df: nearest_neighbours(
        build_index(df), F.col("vec_id") % 999 == 0, cell_size=1000
    ),
    "simhash": lambda df: drop_near_duplicates(df, shard_size=1000),
    "urls": lambda df: filter_urls(
        df, [Rule("allow", "hot.org"), Rule("block", "1.org")], steps=2
    ),
}


@pytest.fixture(autouse=True)
def fixed_plans(spark, monkeypatch):
    monkeypatch.setattr(lookups, "ROWS_PER_LANE", ROWS // 20)
    monkeypatch.setattr(materialize, "BROADCAST_LIMIT_BYTES", 1000)
    settings = {
        "adaptive.enabled": False,
        "autoBroadcastJoinThreshold": -1,
        "shuffle.partitions": 24,
    }
    settings["execution.arrow.maxRecordsPerBatch"] = 10_000
    with session_settings(
        spark, {f"spark.sql.{name}": value for name, value in settings.items()}
    ):
        yield


@pytest.fixture
def skewed(spark):
    """A DataFrame with document, page and embedding columns in which half the rows have identical content."""
    base_df = spark.range(0, ROWS, 1, 8).selectExpr(
        "id", "IF(id % 2 = 0, 'hot', string(id)) AS name"
    )
    return base_df.selectExpr(
        *[f"id AS {key}" for key in ("doc_id", "page_id", "vec_id")],
        "concat('the text of ', name) AS text",
        "IF(name = 'hot', name, string(id % 7)) AS source",
        "concat('http://', name, '.org/') AS url",
        "rpad(concat('<a href=//hot.org>', name), 1000) AS html",
        "transform(sequence(1, 16), i -> float(hash(name, i))) AS embedding",
        "0 AS label",
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_hot_key_does_not_cause_shuffle_skew(spark, event_folder, skewed, name):
    def run_operator():
        OPERATORS[name](skewed).write.format("noop").mode("overwrite").save()

    assert max_task_shuffle_rows(spark, event_folder, run_operator) < ROWS / 3


def test_duplicate_rows_with_same_id_are_distributed_across_token_files(
    spark, event_folder, skewed, tmp_path
):
    docs_df = skewed.withColumn(
        "doc_id", F.when(F.col("source") != "hot", F.col("doc_id"))
    )
    tokenizer = Path(resolve_tokenizer_path("word_bpe_49k.json")).read_text(
        encoding="utf-8"
    )
    assert (
        max_task_shuffle_rows(
            spark,
            event_folder,
            lambda: write_token_frames(docs_df, str(tmp_path), tokenizer, 1),
        )
        < ROWS / 3
    )


def test_duplicate_edges_are_counted_without_materializing_pairs(
    spark, event_folder, skewed
):
    duplicates_df = skewed.filter("source = 'hot' OR vec_id < 200")
    results = []
    assert (
        max_task_shuffle_rows(
            spark,
            event_folder,
            lambda: results.extend(cluster_embeddings(duplicates_df).collect()),
        )
        < ROWS / 3
    )
    assert {row[1:3] for row in results if row.vec_id % 2 == 0} == {(ROWS // 2 - 1, 0)}
