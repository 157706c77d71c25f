"""Tests for graph jobs on graphs with known results: long chains, hubs and planted communities."""

import random

from pyspark.sql import functions as F

from tests.support import seconds_after_noon, frame, payment, collect_sorted_rows
from txrisk.graphs import accounts, communities, network, queries
from txrisk.graphs.components import connected_components
from txrisk.graphs.proximity import fraud_proximity
from txrisk.schema import FRAUD_REVIEW_SCHEMA


def make_chained_payments(users: list[str]) -> list[dict]:
    """Build payments in which each pair of consecutive users shares a unique IP address."""
    return [
        payment(
            f"{user}@{edge_index}", user_id=user, ip_address=f"address {edge_index}"
        )
        for edge_index in range(len(users) - 1)
        for user in users[edge_index : edge_index + 2]
    ]


def make_edge_payments(edges: list[tuple[str, str]], times: int = 1) -> list[dict]:
    return [
        payment(f"t{n}", user_id=u, merchant_id=m)
        for n, (u, m) in enumerate(edges * times)
    ]


def create_fraud_reviews_df(spark, *transaction_ids: str):
    rows = [
        (i, transaction_id, True, seconds_after_noon(0))
        for i, transaction_id in enumerate(transaction_ids)
    ]
    return spark.createDataFrame(rows, FRAUD_REVIEW_SCHEMA)


def test_long_randomly_ordered_chain_forms_one_ring(spark):
    users = random.Random(1).sample([f"u{n:04d}" for n in range(1000)], 1000)
    rings_df = accounts.account_rings(frame(spark, make_chained_payments(users)))
    assert collect_sorted_rows(rings_df) == [
        (user, "u0000", 1000) for user in sorted(users)
    ]


def test_connected_components_with_hub_node(spark, as_if_large):
    randrange = random.Random(2).randrange
    edges = [(randrange(300), randrange(300)) for _ in range(120)] + [
        (150, n) for n in range(200, 260)
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node |= dict.fromkeys(merged, merged)
    expected = {
        node: min(nodes) for node, nodes in component_by_node.items() if len(nodes) > 1
    }
    assert (
        dict(
            collect_sorted_rows(
                connected_components(spark.createDataFrame(edges, ["a", "b"]))
            )
        )
        == expected
    )


def test_shared_ip_links_25_users_but_not_26(spark):
    rows = [
        payment("t", user_id=f"{size}-{n}", ip_address=str(size))
        for size in (25, 26)
        for n in range(size)
    ]
    rings_df = accounts.account_rings(frame(spark, rows))
    assert collect_sorted_rows(rings_df.drop("user_id").distinct()) == [("25-0", 25)]


def test_proximity_breaks_ties_by_lowest_source_id(spark):
    users = ["z", "p", "q", "r", "s", "t", "a"]
    proximity_df = fraud_proximity(
        frame(spark, make_chained_payments(users)),
        create_fraud_reviews_df(spark, "z@0", "a@5"),
    )
    assert sorted(zip(users, [0, 1, 2, 3, 2, 1, 0], "zzzaaaa")) == collect_sorted_rows(
        proximity_df
    )


def test_proximity_traverses_entire_chain(spark):
    users = random.Random(1).sample([f"u{n:04d}" for n in range(30)], 30)
    proximity_df = fraud_proximity(
        frame(spark, make_chained_payments(users)),
        create_fraud_reviews_df(spark, f"{users[0]}@0"),
    )
    assert collect_sorted_rows(proximity_df) == sorted(
        (user, hops, users[0]) for hops, user in enumerate(users)
    )


def test_proximity_handles_branches_unusual_ids_and_unreachable_users(
    spark, either_size
):
    main_chain = ["z", *"pqrstuv", ""]
    branch = ["z", "é", "😀", "x"]
    unreachable = ["far", "away"]
    rows = [
        {**row, "ip_address": f"{row['ip_address']} of chain {chain_index}"}
        for chain_index, users in enumerate([main_chain, branch, unreachable])
        for row in make_chained_payments(users)
    ]
    proximity_df = fraud_proximity(
        frame(spark, rows), create_fraud_reviews_df(spark, "z@0", "@7")
    )
    expected = [*zip(main_chain, [0, 1, 2, 3, 4, 3, 2, 1, 0], [*"zzzz", *[""] * 5])]
    assert sorted(collect_sorted_rows(proximity_df)) == sorted(
        [*expected, *zip(branch[1:], [1, 2, 3], "zzz")]
    )


def test_user_and_merchant_with_same_id_are_distinct_nodes(spark):
    risk_df = network.propagate_risk(
        frame(spark, make_edge_payments([("x", "x")])),
        create_fraud_reviews_df(spark, "t0"),
        1,
    )
    assert collect_sorted_rows(risk_df) == [
        ("merchant", "x", 0.85),
        ("user", "x", 0.15),
    ]


def test_k_core_iteratively_prunes_low_degree_nodes(spark):
    core_edges = [(f"u{u}", f"m{m}") for u in range(3) for m in range(3)]
    tail_edges = [
        ("v0", "m0"),
        ("v0", "m1"),
        ("v0", "n0"),
        ("u0", "n0"),
        ("v1", "n0"),
        ("v1", "m0"),
    ]
    tail_edges += [("v1", "n1"), ("u0", "n1")]
    core_df = network.repeat_payment_core(
        frame(spark, make_edge_payments(core_edges + tail_edges, times=2))
    )
    assert collect_sorted_rows(core_df) == [
        (node_type, f"{node_type[0]}{n}", 3)
        for node_type in ("merchant", "user")
        for n in range(3)
    ]


def test_detects_planted_communities_despite_merchant_and_user_hubs(spark):
    randrange = random.Random(4).randrange
    users = [f"{group}/u{n}" for group in "abcd" for n in range(15)]
    internal_edges = [
        (user, f"{user[0]}/m{randrange(5)}") for user in users for _ in range(9)
    ]
    hub_edges = [(user, "mall") for user, _ in internal_edges[::9]] + [
        ("guest", m) for _, m in internal_edges[::9]
    ]
    communities_df = communities.find_communities(
        frame(spark, make_edge_payments(internal_edges + hub_edges))
    )
    members_df = communities_df.where(F.col("node_id").contains("/"))
    assignments = collect_sorted_rows(
        members_df.select(F.left("node_id", F.lit(1)), "community_id").distinct()
    )
    assert [(group, community_id[0]) for group, community_id in assignments] == list(
        zip("abcd", "abcd")
    )


def test_communities_are_unchanged_with_separate_hub_handling_and_no_broadcast(
    spark, request
):
    internal_edges = [
        (f"{c}/u{u}", f"{c}/m{m}") for c in "ab" for u in range(4) for m in range(3)
    ]
    payments_df = frame(
        spark,
        make_edge_payments(
            internal_edges + [("guest", merchant) for _, merchant in internal_edges[1:]]
        ),
    )
    expected = collect_sorted_rows(communities.find_communities(payments_df))
    request.getfixturevalue("as_if_large")
    assert (
        len(expected) == 15
        and collect_sorted_rows(communities.find_communities(payments_df)) == expected
    )


def test_chain_communities_merge_until_no_modularity_gain(spark):
    num_edges = 6000
    edges = [(f"u{(n + 1) // 2}", f"m{n // 2}") for n in range(num_edges)]
    communities_pdf = communities.find_communities(
        frame(spark, make_edge_payments(edges))
    ).toPandas()
    community_by_node = communities_pdf.set_index("node_id").community_id
    volume_pdf = communities_pdf.pivot_table(
        "payments", "community_id", "node_type", "sum", fill_value=0
    )
    for a, b in {
        (community_by_node[user], community_by_node[merchant])
        for user, merchant in edges
    }:
        null_model_weight = (
            volume_pdf.user[a] * volume_pdf.merchant[b]
            + volume_pdf.user[b] * volume_pdf.merchant[a]
        )
        assert a == b or null_model_weight >= num_edges


def test_community_statistics_match_source_payments(spark, data_dir):
    communities_pdf = queries.payment_communities(spark, data_dir).toPandas()
    edges = spark.read.parquet(f"{data_dir}/payments.parquet").select(
        "user_id", "merchant_id"
    )
    edges = edges.dropna().toPandas()
    community_by_node = communities_pdf.set_index(["node_type", "node_id"]).community_id
    is_internal = edges.user_id.map(community_by_node["user"]) == edges.merchant_id.map(
        community_by_node["merchant"]
    )

    assert len(communities_pdf) == edges.user_id.nunique() + edges.merchant_id.nunique()
    assert (
        is_internal.mean() > 0.6
        and communities_pdf.community_size.max() < len(communities_pdf) / 2
    )
    assert (
        round((communities_pdf.inside_share * communities_pdf.payments).sum())
        == 2 * is_internal.sum()
    )
    assert (
        communities_pdf.groupby("community_id").node_id.transform("size")
        == communities_pdf.community_size
    ).all()
