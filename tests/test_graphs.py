"""Tests for graph algorithms and graph-based reports against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from edgetally.operators import graphs, materialize
from edgetally.operators.graphs import connected_components, page_rank
from edgetally.plans import traffic
from edgetally.reports.clients import shared_token_groups
from edgetally.session import session_settings
from tests import brute_force
from tests.comparison import assert_rows, query, rows
from tests.samples import make_dataframe, request, requests


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    if request.param == "shuffled":
        monkeypatch.setattr(materialize, "BROADCAST_LIMIT_BYTES", 0)


def reference_token_components(client_tokens):
    components = brute_force.components(
        (("client", client), ("token", token)) for client, token in client_tokens
    )
    groups = [
        ([name for node_type, name in nodes if node_type == "client"], len(nodes))
        for nodes in components
    ]
    return [
        (ip, min(clients), len(clients), size - len(clients))
        for clients, size in groups
        for ip in clients
    ]


@pytest.mark.usefixtures("either_join")
def test_connected_components_with_chain_star_and_random_edges(spark):
    rng = random.Random(1)
    chain_edges = list(pairwise(f"chain-{i}" for i in rng.sample(range(150), 150)))
    star_edges = [("hub", f"spoke-{i}") for i in range(50)]
    random_edges = [
        (f"n{rng.randrange(60)}", f"m{rng.randrange(60)}") for _ in range(40)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, *random_edges, ("hub", "hub")]
    nodes_by_component = defaultdict(set)
    for node, component in rows(
        connected_components(
            make_dataframe(spark, edges, "source string, target string")
        )
    ):
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == brute_force.components(
        edges
    )


def test_connected_components_with_small_arrow_batches(spark, monkeypatch):
    monkeypatch.setattr(graphs, "_BATCHES_AT_ONCE", 1)
    edges_df = (
        spark.range(3000)
        .filter("id % 1000 > 0")
        .selectExpr("id AS source", "id - 1 AS target")
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 5}):
        components_df = connected_components(edges_df)
    stats_df = (
        components_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("component")
    )
    assert_rows(
        stats_df, [(min_node, min_node + 999, 1000) for min_node in (0, 1000, 2000)]
    )


@pytest.mark.usefixtures("either_join")
def test_page_rank_with_dangling_and_unreachable_nodes(spark):
    weights = {
        ("a", "b"): 3,
        ("a", "c"): 1,
        ("b", "a"): 2,
        ("start", "a"): 5,
        ("b", "end"): 1,
        ("x", ""): 1,
    }
    edge_rows = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = make_dataframe(
        spark, edge_rows, "source string, target string, weight long"
    )
    assert_rows(
        page_rank(edges_df, iterations=3), brute_force.page_rank(weights, iterations=3)
    )


def test_prefetch_rank_uses_per_client_path_transitions(spark, odd_warehouse):
    visits = query(
        odd_warehouse,
        "SELECT client_ip, event_ts, path FROM timed_requests WHERE client_ip IS NOT NULL AND uri IS NOT NULL",
    )
    transitions = Counter(
        (path, next_path)
        for (client, time, path), (next_client, next_time, next_path) in pairwise(
            sorted(visits)
        )
        if client == next_client
        and path != next_path
        and (next_time - time).total_seconds() <= 60
    )
    assert_rows(
        traffic.prefetch_rank(spark, odd_warehouse), brute_force.page_rank(transitions)
    )


def test_token_groups_link_clients_transitively(spark):
    client_tokens = [
        ("c", "t1"),
        ("b", "t1"),
        ("b", "t2"),
        ("a", "t2"),
        ("a", "t2"),
        ("", "t3"),
        ("z", "t4"),
        ("z", "t5"),
    ]
    ignored = [
        request(client_ip=None, uri="/?token=t1"),
        request(uri="/?token="),
        request(uri="/?page_token=t1"),
    ]
    valid = [
        request(client_ip=client, uri=f"/v?x=1&token={token}&token=other")
        for client, token in client_tokens
    ]
    assert_rows(
        shared_token_groups(requests(spark, [*valid, *ignored])),
        reference_token_components(client_tokens),
    )


def test_token_groups_match_reference_on_sample_logs(spark, medium_warehouse):
    client_tokens = []
    for client, uri in query(
        medium_warehouse, "SELECT client_ip, uri FROM requests WHERE contains(uri, '?')"
    ):
        tokens = [
            param[6:]
            for param in uri.partition("?")[2].split("&")
            if param.startswith("token=")
        ]
        if client is not None and tokens and tokens[0]:
            client_tokens.append((client, tokens[0]))
    assert_rows(
        traffic.shared_token_groups(spark, medium_warehouse),
        reference_token_components(client_tokens),
    )
