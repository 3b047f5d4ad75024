"""Components of small graphs built by the test."""

from fleetloom.operators.graph import connected_components


def components(spark, nodes, edges):
    n = spark.createDataFrame([(x,) for x in nodes], "id string")
    e = spark.createDataFrame(edges, "src string, dst string")
    return dict(connected_components(n, e).collect())


def test_long_chain_is_one_component(spark):
    names = [f"n{i:03d}" for i in range(150)]
    got = components(spark, names, list(zip(names, names[1:])))
    assert got == dict.fromkeys(names, "n000")


def test_star_pair_loop_and_single_nodes(spark):
    edges = [("hub", f"leaf{i}") for i in range(20)] + [("x", "y"), ("y", "x"), ("z", "z"), (None, "x")]
    nodes = ["hub", "x", "y", "z", *[f"leaf{i}" for i in range(20)]]
    got = components(spark, nodes, edges)
    assert {k: v for k, v in got.items() if v != "hub"} == {"x": "x", "y": "x", "z": "z"}
    assert components(spark, ["a", "b"], []) == {"a": "a", "b": "b"}
