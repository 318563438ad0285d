"""Compute host trust and distrust scores with personalised PageRank over the link graph, using DataFrame operations.

Trust propagates from trusted seeds along links (Gyöngyi, Garcia-Molina and Pedersen, 2004). Distrust propagates
from blocked seeds along reversed links (Krishnan and Raj, 2006), because a host controls its outbound
links but not its inbound links.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgetally.operators.lookups import join_materialized_lookup, make_lookup_joiner
from edgetally.operators.materialize import Size, measure, materialize_to_parquet


def rank_hosts(
    links: DataFrame,
    seeds: DataFrame,
    steps: int = 20,
    damping: float = 0.85,
    min_distrust: float = 0.01,
) -> DataFrame:
    """Return ``trust``, ``distrust`` and ``is_blocked`` for each ``host`` reached by either propagation.

    ``links`` has ``source`` and ``target`` host columns, and ``seeds`` has ``host`` and ``is_trusted``.
    Seeds keep their labels, and a seed with conflicting labels is blocked. Any other host is blocked if its
    distrust exceeds its trust and is at least ``min_distrust`` divided by the number of blocked seeds.
    Rows with nulls, duplicate links and self-loops are ignored.
    """
    links = materialize_to_parquet(
        links.select("source", "target")
        .filter(F.col("source") != F.col("target"))
        .distinct()
    )
    seeds = seeds.select("host", "is_trusted").dropna()
    seeds = materialize_to_parquet(
        seeds.groupBy("host").agg(F.bool_and("is_trusted").alias("is_trusted"))
    )
    hosts = (
        links.select(F.explode(F.array("source", "target")).alias("host"))
        .union(seeds.select("host"))
        .distinct()
    )
    size = measure(hosts.withColumn("rank", F.lit(0.0)))

    reversed_links = links.select(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    trust = _personalised_page_rank(
        links, seeds.filter("is_trusted"), size, steps, damping
    )
    distrust = _personalised_page_rank(
        reversed_links, seeds.filter(~F.col("is_trusted")), size, steps, damping
    )
    ranks = (
        trust.toDF("host", "trust")
        .join(distrust.toDF("host", "distrust"), "host", "full")
        .fillna(0.0)
    )
    num_blocked_seeds = seeds.filter(~F.col("is_trusted")).count()
    is_suspect = (F.col("distrust") > F.col("trust")) & (
        F.col("distrust") * num_blocked_seeds >= min_distrust
    )
    is_blocked = F.coalesce(~F.col("is_trusted"), is_suspect)
    return ranks.join(seeds, "host", "left").select(
        "host", "trust", "distrust", is_blocked.alias("is_blocked")
    )


def _personalised_page_rank(
    links: DataFrame, seeds: DataFrame, size: Size, steps: int, damping: float
) -> DataFrame:
    """Return the ``rank`` of each ``host`` within ``steps`` hops of a seed.

    ``size`` is an upper bound on the size of a table of all hosts. Each iteration propagates only the mass
    received in the previous iteration and materializes the result. The sum over all iterations, normalized
    to 1, is the PageRank of a random walk that restarts at a seed, including from dangling nodes.
    """
    deltas = [seeds.select("host", F.lit(1.0).alias("mass"))]
    total_mass = delta_mass = seeds.count()
    if total_mass and not links.isEmpty():
        degrees = materialize_to_parquet(
            links.groupBy("source").agg(F.count("*").alias("degree"))
        )
        join_links = make_lookup_joiner(
            materialize_to_parquet(
                join_materialized_lookup(links, degrees, ["source"])
            ),
            ["source"],
            size,
        )
        while delta_mass and len(deltas) <= steps:
            contribs = join_links(deltas[-1].toDF("source", "mass")).groupBy(
                F.col("target").alias("host")
            )
            deltas.append(
                materialize_to_parquet(
                    contribs.agg(
                        (damping * F.sum(F.col("mass") / F.col("degree"))).alias("mass")
                    )
                )
            )
            delta_mass = deltas[-1].agg(F.zeroifnull(F.sum("mass"))).first()[0]
            total_mass += delta_mass
    return (
        reduce(DataFrame.union, deltas)
        .groupBy("host")
        .agg((F.sum("mass") / max(total_mass, 1)).alias("rank"))
    )
