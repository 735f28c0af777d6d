"""Tests for iterative graph algorithms against brute-force results."""

import math
import random
from collections import defaultdict
from itertools import pairwise
from pathlib import Path

import pytest

from flowsieve.operators.components import connected_components
from flowsieve.sources.tables import create_small_dataframe
from tests.support.compare import collect_rows, read_table_records


def read_host_edges(data_dir: str, attacks_only: bool) -> list[tuple]:
    return [
        (flow["src_ip_zeek"].strip(), flow["dest_ip_zeek"].strip(), flow["datetime"])
        for flow in read_table_records(data_dir, "flow_archive")
        if flow["label_binary"] or not attacks_only
    ]


def test_long_chain_and_star_each_form_one_component(spark, at_any_size):
    chain_edges = list(pairwise(random.Random(1).sample(range(500), 500)))
    star_edges = [(-1, leaf) for leaf in range(-300, -1)]
    edges = create_small_dataframe(spark, chain_edges + star_edges, "a int, b int")
    components = defaultdict(set)
    for node, component_id in collect_rows(connected_components(edges)):
        components[component_id].add(node)
    assert sorted(components.values(), key=len) == [
        set(range(-300, 0)),
        set(range(500)),
    ]
