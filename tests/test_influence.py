"""Influence over a small graph against the solved equations."""

import numpy as np

from tessera.operators.influence import DAMPING, influence


def test_influence_solves_its_equations(spark):
    # Made-up graph: a loop, a much mentioned node, one without outgoing edges and one without any.
    nodes = ["a", "b", "c", "d", "e"]
    edges = [("a", "b", 3), ("b", "a", 1), ("b", "c", 1), ("c", "b", 2), ("a", "d", 1)]
    got = {r["node"]: r["influence"] for r in influence(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "source string, target string, weight long")).collect()}
    passed = np.zeros((5, 5))
    for source, target, weight in edges:
        passed[nodes.index(target), nodes.index(source)] = weight
    sums = passed.sum(axis=0)
    passed = np.where(sums > 0, passed / np.where(sums > 0, sums, 1), 1 / 5)
    want = np.linalg.solve(np.eye(5) - DAMPING * passed, np.full(5, (1 - DAMPING) / 5))
    assert abs(sum(got.values()) - 1) < 1e-9
    for node, value in zip(nodes, want):
        assert abs(got[node] - value) < 1e-3 * value


def test_no_nodes_give_no_rows(spark):
    assert influence(spark.createDataFrame([], "node string"),
                     spark.createDataFrame([], "source string, target string, weight long")).isEmpty()
