"""The conversation trie against a plain dictionary of prefixes, on made-up conversations."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratus.llm.prefix_trie import conversation_trie

COLUMNS = "conv_id long, turn long, role string, text string, depth int"


def plain_trie(conversations):
    """{path: node} from {id: list of turns}."""
    nodes = {}
    for name, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(name)
    below = {path: [0, 0, 0] for path in nodes}  # children, leaves, saved
    for path in sorted(nodes, key=len, reverse=True):
        below[path][1] += below[path][0] == 0
        if path:
            below[path][2] += (len(nodes[path]) - 1) * len(path[-1][1])
            above = below[path[:-1]]
            above[0] += 1
            above[1] += below[path][1]
            above[2] += below[path][2]
    rows = []
    for path, members in nodes.items():
        ends = ",".join(str(name) for name in sorted(members) if len(conversations[name]) == len(path))
        rows.append((
            min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members), *below[path],
            hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def made_up():
    rng = np.random.default_rng(5)
    rows, own = [], {}
    for name in range(400):
        turns = [("user", "Hello"), ("assistant", "é?")][: rng.integers(0, 3)]
        turns += [("user", "x" * int(n)) for n in rng.integers(0, 3, rng.integers(0, 7))]
        if name % 9 == 0:
            turns = [("user", "the same")] * 5  # many copies
        own[name * 37] = turns
        rows += [(name * 37, at if at else None, *turn, 1) for at, turn in enumerate(turns)]
    own[5] = [("user", f"turn {n}") for n in range(150)]
    own[6] = own[5][:90] + [("", "")]
    rows += [(5, n, *turn, 1) for n, turn in enumerate(own[5])]
    rows += [(6, n, *turn, 1) for n, turn in enumerate(own[5][:90])] + [(6, 99, None, None, 1)]
    return rows, own


@pytest.mark.parametrize("segment_turns", [64, 2, 1])
def test_nodes_equal_those_of_a_plain_trie(spark, made_up, segment_turns):
    rows, own = made_up
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")  # several shards, although the rows are few
    try:
        frame = spark.createDataFrame(rows + [(None, 1, "user", "no id", 1)], COLUMNS)
        members = spark.createDataFrame([(name,) for name in own] + [(None,)], "conv_id long")
        found = conversation_trie(frame, members, segment_turns=segment_turns).collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted((tuple(r) for r in found), key=str) == plain_trie(own)


def test_repeated_rows_are_turns_and_empty_tables_have_no_nodes(spark):
    frame = spark.createDataFrame([(1, 0, "user", "again", 1)] * 2, COLUMNS)
    found = sorted((r.depth, r.saved_tokens, r.n_leaves) for r in conversation_trie(frame).collect())
    assert found == [(0, 0, 1), (1, 0, 1), (2, 0, 1)]
    assert conversation_trie(frame.where(F.lit(False))).count() == 0
