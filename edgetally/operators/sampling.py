"""Request sampling for long-term trace retention."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgetally.functions.requests import DEFAULT_ERROR_THRESHOLD, is_error, is_non_empty
from edgetally.operators.bloom import with_possible_match
from edgetally.operators.lookups import make_lookup_joiner
from edgetally.operators.materialize import checkpointed, measure
from edgetally.operators.normalize import require_region
from edgetally.schemas import LOG_FIELDS


def sample_traces(
    logs: DataFrame,
    sampling_factor: int = 20,
    error_threshold: int = DEFAULT_ERROR_THRESHOLD,
) -> DataFrame:
    """Keep all rows for request ids that failed on any hop, and for one in ``sampling_factor`` of the other ids.

    Sampling hashes the request id, so it is deterministic across runs and hops. Multiplying
    by ``sample_weight`` gives unbiased totals.
    """
    candidates = (
        require_region(logs)
        .filter(is_non_empty(F.col("request_id")))
        .select(*LOG_FIELDS)
    )
    failures = candidates.filter(is_error(F.col("status"), error_threshold))
    failed_ids = checkpointed(
        failures.select("request_id", F.lit(True).alias("has_failed")).distinct()
    )
    lookup_size = measure(failed_ids)
    is_sampled = F.pmod(F.xxhash64("request_id"), F.lit(sampling_factor)) == 0
    if not lookup_size.is_broadcastable:
        bloom_flagged = with_possible_match(
            candidates, failed_ids, "request_id", "may_have_failed"
        )
        candidates = bloom_flagged.filter(is_sampled | F.col("may_have_failed"))
    return (
        make_lookup_joiner(candidates, ["request_id"], lookup_size, "left")(failed_ids)
        .select(
            *LOG_FIELDS,
            F.when(F.col("has_failed"), 1)
            .when(is_sampled, sampling_factor)
            .alias("sample_weight")
        )
        .filter(F.col("sample_weight").isNotNull())
    )
