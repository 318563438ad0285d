"""Client segmentation by behavioural clustering and abuse scoring."""

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgetally.functions.numbers import safe_ratio, sum_where
from edgetally.functions.times import MINUTE, time_bucket_index
from edgetally.functions.uris import file_type, uri_path
from edgetally.operators.lookups import join_lookup
from edgetally.operators.materialize import checkpointed
from edgetally.operators.normalize import with_valid_time
from edgetally.operators.rollup import REGION_DAY
from edgetally.operators.tally import (
    COUNTERS,
    finalize_partials,
    sum_columns,
    aggregate_partials,
)
from edgetally.schemas import ROLLUP_SCHEMA

ORDINARY = "ordinary"

# HTTP statuses for invalid requests and missing or forbidden resources.
_REJECTION_STATUSES = (400, 401, 403, 404, 405, 410)
# Asset types that browsers and media players fetch automatically after a page load.
_EMBEDDED_TYPES = (
    "css",
    "gif",
    "ico",
    "jpeg",
    "jpg",
    "js",
    "m3u8",
    "m4s",
    "mpd",
    "png",
    "svg",
    "ts",
    "webp",
    "woff2",
)


@dataclass(frozen=True)
class AbuseLevels:
    """Thresholds at which each signal is equally likely to indicate abuse or normal traffic."""

    probed_paths: int = 10
    refused_share: float = 0.2
    scraped_paths: int = 100
    requests_per_minute: int = 120


DEFAULT_ABUSE_LEVELS = AbuseLevels()


def client_behaviour_clusters(
    requests: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster clients with k-means on their volume, hit ratio, error rate and response size."""
    profiles = checkpointed(
        requests.filter(F.col("client_ip").isNotNull())
        .groupBy("client_ip")
        .agg(
            F.count("*").alias("request_count"),
            (F.count_if("is_cache_hit") / F.count("*")).alias("cache_hit_ratio"),
            (F.count_if("is_error") / F.count("*")).alias("error_rate"),
            F.avg(F.greatest("bytes", F.lit(0))).alias("mean_bytes"),
        )
    )
    if profiles.isEmpty():
        return profiles.withColumn("cluster_id", F.lit(0))
    features = profiles.withColumns(
        {"volume": F.log("request_count"), "size": F.log1p("mean_bytes")}
    )
    stages = [
        VectorAssembler(
            inputCols=["volume", "cache_hit_ratio", "error_rate", "size"],
            outputCol="point",
        ),
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        # The block solver fails when there are fewer distinct points than clusters.
        KMeans(
            k=num_clusters,
            seed=seed,
            tol=0.01,
            maxIter=50,
            solver="row",
            predictionCol="cluster_id",
        ),
    ]
    return (
        Pipeline(stages=stages)
        .fit(features)
        .transform(features)
        .select(*profiles.columns, "cluster_id")
    )


def abusive_client_scores(
    requests: DataFrame, thresholds: AbuseLevels = DEFAULT_ABUSE_LEVELS
) -> DataFrame:
    """Score each client from 0 to 1 for scanning, scraping and flooding, and assign the most likely label.

    Each score multiplies a volume signal by a ratio, to avoid false positives on low-volume clients
    and on busy proxies that serve legitimate users:

    * a scanner is rejected on many distinct paths, and on a large fraction of its requests;
    * a scraper fetches many distinct pages, each about once and without their embedded assets;
    * a flooder has a very high peak request rate, mostly on the same few paths.
    """
    client_requests = requests.filter(F.col("client_ip").isNotNull())
    count = F.col("request_count")
    rejections = F.col("refused")
    is_page = (rejections < count) & ~F.coalesce(
        file_type(F.col("path")).isin(*_EMBEDDED_TYPES), F.lit(False)
    )
    path_stats = (
        client_requests.groupBy("client_ip", uri_path("uri").alias("path"))
        .agg(
            F.count("*").alias("request_count"),
            F.count_if("is_error").alias("error_count"),
            F.count_if(F.col("status").isin(*_REJECTION_STATUSES)).alias("refused"),
        )
        .groupBy("client_ip")
        .agg(
            *sum_columns("request_count", "error_count", "refused"),
            F.count("path").alias("distinct_paths"),
            F.count_if(rejections == count).alias("probed_paths"),
            F.count_if(is_page).alias("pages"),
            sum_where(F.col("path").isNotNull(), F.pow(count, 2)).alias(
                "squared_counts"
            ),
        )
    )
    peak_rates = (
        with_valid_time(client_requests)
        .groupBy("client_ip", time_bucket_index("event_ts", MINUTE))
        .count()
        .groupBy("client_ip")
        .agg(F.max("count").alias("peak_per_minute"))
    )
    rejection_score = _soft_threshold(
        safe_ratio(rejections, count), thresholds.refused_share
    )
    path_concentration = safe_ratio(F.sqrt("squared_counts"), count)
    scores = {
        "scanner": _soft_threshold(F.col("probed_paths"), thresholds.probed_paths)
        * rejection_score,
        "scraper": _soft_threshold(F.col("pages"), thresholds.scraped_paths)
        * safe_ratio("pages", count),
        "flooder": _soft_threshold(
            F.col("peak_per_minute"), thresholds.requests_per_minute
        )
        * path_concentration,
    }
    candidates = [
        F.struct(score.alias("score"), F.lit(label).alias("kind"))
        for label, score in scores.items()
    ]
    top_candidate = F.greatest(*candidates)
    return (
        path_stats.join(peak_rates, "client_ip", "left")
        .fillna(0, subset=["peak_per_minute"])
        .select(
            "client_ip",
            count,
            safe_ratio("error_count", count).alias("error_rate"),
            "distinct_paths",
            "probed_paths",
            "peak_per_minute",
            *[score.alias(f"{label}_score") for label, score in scores.items()],
            top_candidate["score"].alias("abuse_score"),
            F.when(top_candidate["score"] >= 0.5, top_candidate["kind"])
            .otherwise(ORDINARY)
            .alias("verdict"),
        )
    )


def health_without_abusers(
    requests: DataFrame, thresholds: AbuseLevels = DEFAULT_ABUSE_LEVELS
) -> DataFrame:
    """Compute the rollup metrics excluding abusive clients, plus counts of the excluded requests and errors.

    A scanner's 404s do not reflect a region's health, but would otherwise consume its error budget.
    """
    verdicts = abusive_client_scores(requests, thresholds).select(
        "client_ip", "verdict"
    )
    labelled_requests = join_lookup(
        requests, verdicts.filter(F.col("verdict") != ORDINARY), ["client_ip"], "left"
    )
    is_abusive = F.col("is_abusive")
    abuse_counters = {
        "abusive_requests": "request_count",
        "abusive_errors": "error_count",
    }
    partials = aggregate_partials(
        labelled_requests, [*REGION_DAY, F.isnotnull("verdict").alias("is_abusive")]
    ).select(
        *REGION_DAY,
        F.when(~is_abusive, F.col("time_taken_ms")).alias("time_taken_ms"),
        *[
            F.when(~is_abusive, F.col(name)).otherwise(0).alias(name)
            for name in COUNTERS
        ],
        *[
            F.when(is_abusive, F.col(counter)).otherwise(0).alias(name)
            for name, counter in abuse_counters.items()
        ],
    )
    health = finalize_partials(
        partials, REGION_DAY, **{name: F.sum(name) for name in abuse_counters}
    )
    return health.select(*ROLLUP_SCHEMA.names, *abuse_counters)


def _soft_threshold(value: Column, threshold: float) -> Column:
    """Map a value to 0..1 with a sigmoid curve that crosses 0.5 at ``threshold``."""
    odds = F.pow(value / threshold, 2)
    return odds / (1 + odds)
