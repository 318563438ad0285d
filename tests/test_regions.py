"""Tests for region dimension deduplication, enrichment, seeding and upserts."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from edgetally.jobs.dimension import DimensionError, seed_dimension, upsert_dimension
from edgetally.operators import materialize
from edgetally.operators.regions import dedupe_dimension, enrich
from edgetally.sources.dimension import read_dimension, write_dimension
from tests.comparison import assert_rows, physical_plan, rows
from tests.samples import (
    list_data_files,
    dimension,
    make_dataframe,
    logs,
    request,
    write_lines,
)

REGION_ROWS = [
    ("a", "primary", "A"),
    ("a", "primary", "A"),
    ("a", "secondary", None),
    ("a", None, "Z"),
    ("A", "partner", "Upper"),
    (None, "primary", "Nowhere"),
]


@pytest.fixture
def measures(spark):
    return make_dataframe(
        spark,
        [("a", 10), ("a", 20), ("b", 30)],
        "edge_region string, request_count long",
    )


def make_region_logs(spark, *codes):
    return logs(spark, [request(edge_region=code) for code in codes])


def test_dedupe_keeps_max_row_per_region(spark):
    assert_rows(
        dedupe_dimension(dimension(spark, *REGION_ROWS)),
        [("a", "secondary", None), ("A", "partner", "Upper")],
    )


@pytest.mark.parametrize("strategy", ["auto", "broadcast", "shuffle"])
def test_enrich_does_not_add_or_drop_rows(spark, measures, strategy):
    assert_rows(
        enrich(measures, dimension(spark, *REGION_ROWS), strategy),
        [
            ("a", 10, "secondary", None),
            ("a", 20, "secondary", None),
            ("b", 30, None, None),
        ],
    )


def test_enrich_without_dimension_adds_null_columns(spark, measures):
    enriched_df = enrich(measures, None)
    assert enriched_df.dtypes == enrich(measures, dimension(spark)).dtypes
    assert set(rows(enriched_df, "region_tier", "region_display_name")) == {
        (None, None)
    }


def test_dimension_is_broadcast_only_below_size_limit(spark, measures, monkeypatch):
    dimension_df = dimension(spark, *REGION_ROWS)
    assert "BroadcastHashJoin" in physical_plan(
        enrich(measures, dimension_df, "broadcast")
    )
    assert "SortMergeJoin" in physical_plan(enrich(measures, dimension_df, "shuffle"))
    monkeypatch.setattr(materialize, "BROADCAST_LIMIT_BYTES", 10)
    assert "SortMergeJoin" in physical_plan(enrich(measures, dimension_df, "broadcast"))


def test_enrich_rejects_unknown_join_strategy(spark, measures):
    with pytest.raises(ValueError, match="unknown join strategy"):
        enrich(measures, dimension(spark), "nested")


@pytest.mark.parametrize("path", [None, "", "${DIMENSION_PATH}"])
def test_read_dimension_returns_none_for_unset_path(spark, path):
    assert read_dimension(spark, path) is None


def test_read_dimension_raises_for_nonexistent_path(spark, tmp_path):
    with pytest.raises(AnalysisException):
        read_dimension(spark, str(tmp_path / "typo"))


def test_seed_derives_dimension_on_first_run_only(spark, tmp_path):
    path = str(tmp_path / "regions")
    expected = [
        ("us-east-1", "primary", "Us East 1"),
        ("eu-west-1", "secondary", "Eu West 1"),
    ]
    assert_rows(
        seed_dimension(
            make_region_logs(spark, "us-east-1", "eu-west-1", "eu-west-1", None), path
        ),
        expected,
    )
    files = list_data_files(path)
    assert_rows(seed_dimension(make_region_logs(spark, "ap-new-1"), path), expected)
    assert list_data_files(path) == files


def test_seed_preserves_curated_file_and_populates_empty_directory(spark, tmp_path):
    curated_path = write_lines(
        tmp_path / "kept" / "regions.jsonl", '{"edge_region": "x"}'
    )
    assert_rows(
        seed_dimension(make_region_logs(spark, "a"), curated_path), [("x", None, None)]
    )
    (tmp_path / "stopped").mkdir()
    assert_rows(
        seed_dimension(make_region_logs(spark, "a"), str(tmp_path / "stopped")),
        [("a", "secondary", "A")],
    )


def test_upsert_fills_nulls_preserves_curated_values_and_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "regions")
    logs_df = make_region_logs(spark, "us-a", "us-b", "us-c")
    write_dimension(
        dimension(
            spark, ("us-a", "retired", ""), ("us-b", None, "Bee"), ("idle", None, None)
        ),
        path,
    )
    merged = [
        ("us-a", "retired", ""),
        ("us-b", "primary", "Bee"),
        ("us-c", "primary", "Us C"),
        ("idle", None, None),
    ]
    actions = ["unchanged", "updated", "inserted", "unchanged"]
    assert_rows(
        upsert_dimension(logs_df, path),
        [(*row, action) for row, action in zip(merged, actions)],
    )
    assert_rows(
        upsert_dimension(logs_df, path), [(*row, "unchanged") for row in merged]
    )


def test_upsert_recovers_curated_values_after_interrupted_overwrite(spark, tmp_path):
    path = str(tmp_path / "regions")
    write_dimension(dimension(spark, ("a", "partner", "Curated")), f"{path}.merged")
    Path(path, "_temporary").mkdir(parents=True)
    assert_rows(
        upsert_dimension(make_region_logs(spark, "a"), path),
        [("a", "partner", "Curated", "unchanged")],
    )


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ('{"edge_region": "b", "region_tier": "partner",}', "not one JSON object"),
        ('{"edge_region": "b"} {"edge_region": "c"}', "not one JSON object"),
        ('{"edge_region": "b", "owner": "network team"}', "unknown or repeated key"),
        (
            '{"edge_region": "b", "region_tier": "x", "region_tier": "y"}',
            "unknown or repeated key",
        ),
        (
            '{"edge_region": null, "region_display_name": "Planned"}',
            "names no edge_region",
        ),
        ('{"edge_region": "a", "region_tier": "retired"}', "entries that disagree"),
    ],
)
def test_upsert_rejects_lossy_rewrite_and_leaves_dimension_unchanged(
    spark, tmp_path, line, complaint
):
    file = tmp_path / "regions" / "regions.jsonl"
    path = write_lines(file, '{"edge_region": "a", "region_tier": "partner"}', "", line)
    original_text = file.read_text()
    with pytest.raises(DimensionError, match=complaint):
        upsert_dimension(make_region_logs(spark, "a", "b"), path)
    assert (
        list_data_files(tmp_path) == ["regions/regions.jsonl"]
        and file.read_text() == original_text
    )
