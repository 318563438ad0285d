"""Baseline cache hit and latency models, trained on historical requests for anomaly detection.

Both models are linear in hashed categorical features. Requests with identical features are
pre-aggregated into one weighted example, so the training set stays small regardless of log volume.
Prediction needs no join, and unseen categories have no effect.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgetally.functions.uris import file_type, uri_path
from edgetally.operators.materialize import checkpointed
from edgetally.operators.normalize import with_valid_time
from edgetally.operators.tally import count_requests

_HASH_BUCKETS = 1 << 14
_MAX_ITERATIONS = 40
# L2 regularization strength, in requests. Shrinks the coefficients of rare categories toward zero.
_PRIOR_REQUESTS = 2.0


@dataclass(frozen=True)
class CacheHitModel:
    """Predicts cache hit probability from a request's region, method and content type.

    The full path is deliberately not a feature, so a path that always misses is flagged as anomalous.
    """

    fitted: PipelineModel | None

    @classmethod
    def fit(cls, requests: DataFrame) -> "CacheHitModel":
        """Fit the model on normalized requests."""
        features = cls._categories()
        label = F.col("is_cache_hit").cast("double").alias("label")
        train_df = requests.withColumns(features).groupBy(*features, label).count()
        return cls(
            _fit_pipeline(
                train_df, list(features), LogisticRegression(family="binomial")
            )
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``hit_probability`` to rows with a region, method and URI. Defaults to 0.5 without training data."""
        if self.fitted is None:
            return df.withColumn("hit_probability", F.lit(0.5))
        scored = self.fitted.transform(df.withColumns(self._categories()))
        return scored.select(
            *df.columns,
            vector_to_array(F.col("probability"))[1].alias("hit_probability")
        )

    @staticmethod
    def _categories() -> dict[str, Column]:
        section = _top_level_path()
        extension = file_type(uri_path("uri"))
        return {
            "by_region": F.col("edge_region"),
            "by_method": F.upper("method"),
            "by_section": section,
            "by_extension": extension,
            "by_content": _feature_cross(
                section, extension, F.col("uri").contains("?")
            ),
        }


@dataclass(frozen=True)
class LatencyModel:
    """Predicts typical latency from a request's region, size, cache result, status and section.

    The model is fitted on log latency, so effects are multiplicative and a few timeouts do not dominate.
    """

    fitted: PipelineModel | None

    @classmethod
    def fit(cls, requests: DataFrame) -> "LatencyModel":
        """Fit the model on normalized requests with a non-negative latency."""
        features = cls._categories()
        train_df = (
            requests.filter(F.col("time_taken_ms") >= 0)
            .withColumns(features)
            .groupBy(*features)
            .agg(
                F.avg(F.log1p("time_taken_ms")).alias("label"),
                F.count("*").alias("count"),
            )
        )
        return cls(
            _fit_pipeline(train_df, list(features), LinearRegression(solver="l-bfgs"))
        )

    def predict(self, requests: DataFrame) -> DataFrame:
        """Add ``expected_ms`` to normalized requests. Defaults to 0 without training data."""
        if self.fitted is None:
            return requests.withColumn("expected_ms", F.lit(0.0))
        scored = self.fitted.transform(requests.withColumns(self._categories()))
        return scored.select(
            *requests.columns,
            F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("expected_ms")
        )

    @staticmethod
    def _categories() -> dict[str, Column]:
        is_hit = F.col("is_cache_hit")
        size_bucket = F.floor(F.log2(F.greatest(F.col("bytes"), F.lit(1))))
        return {
            "by_region": F.col("edge_region"),
            "by_result": _feature_cross(is_hit),
            "by_size": _feature_cross(size_bucket),
            "by_status": _feature_cross(F.col("status")),
            "by_section": _top_level_path(),
            "by_region_and_result": _feature_cross(F.col("edge_region"), is_hit),
            "by_size_and_result": _feature_cross(size_bucket, is_hit),
        }


def expected_cache_hits(requests: DataFrame, cutoff: datetime) -> DataFrame:
    """Train before ``cutoff``, then return subsequent hit counts and predictions per region, method and URI."""
    train_df, test_df = _split_at_cutoff(requests, cutoff)
    observed = count_requests(test_df, ["edge_region", "method", "uri"]).drop(
        "bytes_served", "error_count"
    )
    return CacheHitModel.fit(train_df).predict(observed)


def unexpected_cache_misses(
    requests: DataFrame, cutoff: datetime, min_z_score: float = 3.0
) -> DataFrame:
    """Return paths with significantly more cache misses from ``cutoff`` onward than predicted for similar content.

    ``surprise`` is the z-score of the miss count. The variance is smoothed by adding 1, so that
    a single unlikely miss does not flag a path.
    """
    count = F.col("request_count")
    hit_probability = F.col("hit_probability")
    misses = F.sum(count - F.col("cache_hit_count"))
    expected = F.sum(count * (1 - hit_probability))
    return (
        expected_cache_hits(requests.filter(F.col("uri").isNotNull()), cutoff)
        .groupBy(uri_path("uri").alias("path"))
        .agg(
            F.sum(count).alias("request_count"),
            misses.alias("miss_count"),
            expected.alias("expected_misses"),
            (
                (misses - expected)
                / F.sqrt(F.sum(count * hit_probability * (1 - hit_probability)) + 1)
            ).alias("surprise"),
        )
        .filter(F.col("surprise") >= min_z_score)
    )


def expected_latencies(requests: DataFrame, cutoff: datetime) -> DataFrame:
    """Train before ``cutoff``, then return the actual and predicted latency of each subsequent request."""
    train_df, test_df = _split_at_cutoff(
        requests.filter(F.col("time_taken_ms") >= 0), cutoff
    )
    predictions = LatencyModel.fit(train_df).predict(test_df)
    return predictions.select(
        "request_id", "edge_region", "event_ts", "uri", "time_taken_ms", "expected_ms"
    )


def _split_at_cutoff(
    requests: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    valid_df = with_valid_time(requests)
    return valid_df.filter(F.col("event_ts") < cutoff), valid_df.filter(
        F.col("event_ts") >= cutoff
    )


def _fit_pipeline(
    train_df: DataFrame, feature_cols: list[str], estimator: Estimator
) -> PipelineModel | None:
    train_df = checkpointed(train_df)
    request_count = train_df.agg(F.sum("count")).first()[0]
    if not request_count:
        return None
    estimator.setParams(
        weightCol="count",
        regParam=_PRIOR_REQUESTS / request_count,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
    )
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=_HASH_BUCKETS
    )
    return Pipeline(stages=[hasher, estimator]).fit(train_df)


def _top_level_path() -> Column:
    """Return the first path segment in lowercase, such as ``/vod``."""
    return F.lower(F.substring_index(uri_path("uri"), "/", 2))


def _feature_cross(*columns: Column) -> Column:
    return F.concat_ws("|", *[column.cast("string") for column in columns])
