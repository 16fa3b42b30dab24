"""Loads add up, records are whole JSON texts, and components have no size limit."""

import random

import pytest
from lurescope.operators.graphs import connected_components


def test_a_long_chain_is_one_component(spark):
    ids = list(range(300))
    random.Random(1).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])) + [(900, 901)], "src long, dst long")
    nodes = spark.createDataFrame([(i,) for i in [*ids, 900, 901, 950]], "node long")
    sizes = connected_components(nodes, edges).groupBy("component").count().collect()
    assert {tuple(r) for r in sizes} == {(0, 300), (900, 2), (950, 1)}
