"""Test the graph algorithms against reference results computed in plain Python."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from playledger.analytics.queries import artist_flow_rank
from playledger.operators import graphs
from playledger.operators.graphs import communities, connected_components, page_rank
from playledger.plain_sql import build_plain_sql
from playledger.schemas import LONG, TEXT, build_schema
from tests.support import make_df, rows, shuffles, sql_rows, write_random_sessions
from tests.test_scaling import CLUSTER_LIKE_CONF

EDGE = build_schema(source=TEXT, target=TEXT, weight=LONG)

ARTIST_TRANSITIONS_SQL = f"""
    SELECT a.artist_id AS source, b.artist_id AS target, count(*)
    FROM ({build_plain_sql("ordered_plays")}) p
    JOIN dim_tracks a ON a.track_id = p.track_id
    JOIN dim_tracks b ON b.track_id = p.next_track_id
    WHERE a.artist_id <> b.artist_id AND next_ts <= played_ts + INTERVAL 30 MINUTE
    GROUP BY ALL
"""


def reference_page_rank(edges, damping, iterations):
    weight_in, weight_out = Counter(), Counter()
    for source, target, weight in edges:
        weight_out[source] += weight
        weight_in[target] += weight
    nodes = sorted(weight_in | weight_out)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not weight_out[node])
        next_scores = dict.fromkeys(
            nodes, (1 - damping + damping * dangling_mass) / len(nodes)
        )
        for source, target, weight in edges:
            next_scores[target] += (
                damping * scores[source] * weight / weight_out[source]
            )
        scores = next_scores
    return [
        (n, weight_in[n], weight_out[n], pytest.approx(scores[n], rel=1e-11))
        for n in nodes
    ]


def test_page_rank_handles_dangling_and_source_nodes(spark):
    edges = [
        ("start", "a", 1),
        ("a", "b", 3),
        ("b", "a", 1),
        ("a", "end", 1),
        ("", "b", 2),
    ]
    ranks_df = page_rank(make_df(spark, edges, EDGE), 0.85, 3)
    assert rows(ranks_df) == reference_page_rank(edges, 0.85, 3)


@pytest.mark.parametrize("dataset", ["awkward_data", "medium_data"])
def test_artist_flow_rank(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    expected = reference_page_rank(sql_rows(folder, ARTIST_TRANSITIONS_SQL), 0.85, 20)
    assert rows(artist_flow_rank(spark, folder)) == expected


def test_artist_ids_are_not_shuffled_per_transition(spark, tmp_path):
    folder = write_random_sessions(tmp_path, id_length=2_000)
    with shuffles(spark, in_bytes=True) as stages:
        ranks = rows(artist_flow_rank(spark, folder))
    assert ranks == reference_page_rank(
        sql_rows(folder, ARTIST_TRANSITIONS_SQL), 0.85, 20
    )
    assert sum(map(sum, stages)) < 3_000_000


def test_connected_components_of_long_chain_star_and_cycle(spark):
    nodes = random.Random(3).sample(range(1000), 260)
    chain = nodes[:120]
    star = nodes[120:240]
    cycle = nodes[240:]
    edges = [*zip(chain, chain[1:]), *((star[0], node) for node in star)]
    edges += 2 * list(zip(cycle, cycle[1:] + cycle[:1]))
    roots_df = connected_components(
        make_df(spark, edges, build_schema(one=LONG, other=LONG))
    )
    components = [chain, star, cycle]
    assert rows(roots_df) == sorted(
        (n, min(c)) for c in components for n in c if n != min(c)
    )


def test_hub_does_not_merge_adjacent_communities(spark):
    cliques = [{f"{prefix}{i}" for i in range(8)} for prefix in "abc"]
    edges = [
        (*endpoints, 3) for clique in cliques for endpoints in permutations(clique, 2)
    ]
    edges += [
        (*endpoints, 1)
        for node in set().union(*cliques)
        for endpoints in permutations([node, "hub"])
    ]
    nodes_by_community = defaultdict(set)
    for node, community in rows(
        communities(make_df(spark, edges, EDGE)).where("node != 'hub'")
    ):
        nodes_by_community[community].add(node)
    assert list(nodes_by_community.values()) == cliques


def test_disconnected_component_does_not_affect_label_propagation(spark):
    def make_chain(prefix, length):
        nodes = [f"{prefix}{i:03}" for i in range(length)]
        return [
            (*endpoints, 1)
            for pair in zip(nodes, nodes[1:])
            for endpoints in permutations(pair)
        ]

    baseline = rows(communities(make_df(spark, make_chain("a", 16), EDGE)))
    combined_df = communities(
        make_df(spark, make_chain("a", 16) + make_chain("b", 300), EDGE)
    )
    assert rows(combined_df.where("node < 'b'")) == baseline


def test_page_rank_splits_skewed_hub_edges_across_tasks(spark, configure, monkeypatch):
    configure(CLUSTER_LIKE_CONF)
    monkeypatch.setattr(graphs, "EDGES_PER_PIECE", 50)
    edges = [("hub", f"leaf {i}", 1 + i % 3) for i in range(2_000)]
    edges.append(("leaf 0", "hub", 1))
    with shuffles(spark) as stages:
        ranks = rows(page_rank(make_df(spark, edges, EDGE), 0.85, 3))
    assert ranks == reference_page_rank(edges, 0.85, 3)
    assert max(records_read for stage in stages for records_read in stage) < 1_000
