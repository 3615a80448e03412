"""Graph operators on small hand-built graphs."""

from pitlane.operators.graph import bipartite_hops, connected_components, star_edges


def test_components_on_a_long_chain_and_isolated_nodes(spark):
    # Made-up graph for the test: a chain 1-2-...-40 (listed backwards), a pair and a loner.
    chain = [(i + 1, i) for i in range(39, 0, -1)] + [(100, 101)]
    edges = spark.createDataFrame(chain + [(b, a) for a, b in chain], "src LONG, dst LONG")
    vertices = spark.createDataFrame([(v,) for v in [*range(1, 41), 100, 101, 500]], "id LONG")
    got = {r.id: r.component for r in connected_components(vertices, edges).collect()}
    assert got == {**{v: 1 for v in range(1, 41)}, 100: 100, 101: 100, 500: 500}


def test_star_edges_link_every_member_to_the_smallest(spark):
    members = spark.createDataFrame([(5, "a"), (3, "a"), (9, "a"), (7, "b")], "node LONG, grp STRING")
    got = sorted(tuple(r) for r in star_edges(members, "node", "grp").collect())
    assert got == [(3, 5), (3, 9), (5, 3), (9, 3)]


def test_bipartite_hops(spark):
    # Made-up memberships for the test: driver 1 shares race a with 2, 2 shares b with 3;
    # 4 races alone.
    members = spark.createDataFrame(
        [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, "c")], "driver LONG, race STRING"
    )
    got = {r.driver: r.hops for r in bipartite_hops(members, "driver", "race", 1).collect()}
    assert got == {1: 0, 2: 1, 3: 2}
    assert bipartite_hops(members, "driver", "race", 99).count() == 0
