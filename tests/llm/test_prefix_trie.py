"""Compare the block-based trie with a turn-by-turn reference. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from evenhand.llm import jobs, prefix_trie
from evenhand.llm.id_digests import digest_ids
from evenhand.llm.prefix_trie import build_trie
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    make_random_text,
    load_rows,
    with_conflicting_columns,
)

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def digest(ids):
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def reference_trie(rows, turnless=()):
    turns_by_conv = defaultdict(list, {conv_id: [] for conv_id in turnless})
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_conv[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    paths = {
        c: tuple(turn[2:] for turn in sorted(turns))
        for c, turns in turns_by_conv.items()
    }
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
            if depth:
                children[path[: depth - 1]].add(path[:depth])
    leaf_counts, saved_words = {}, {}
    for node in sorted(members, key=len, reverse=True):
        ids, child_nodes = members[node], children[node]
        n_words = len(node[-1][1].encode().split()) if node else 0
        leaf_counts[node] = sum(map(leaf_counts.get, child_nodes)) or 1
        saved_words[node] = (
            sum(map(saved_words.get, child_nodes)) + (len(ids) - 1) * n_words
        )
        parent = min(members[node[:-1]]) if node else None
        terminal_digest = digest(c for c in ids if paths[c] == node)
        yield min(ids), len(node), parent, len(ids), len(child_nodes), leaf_counts[
            node
        ], saved_words[node], terminal_digest


def make_branching_conversations(seed, n_conversations=150):
    """Yield turns of conversations that each share a prefix with an earlier one, then diverge."""
    rng, paths = random.Random(seed), [[]]
    for conv_id in rng.sample(range(-5000, 20_000), n_conversations):
        path = rng.choice(paths)[: rng.randrange(20)]
        path += rng.choices(
            ["yes", "no thanks", "", "say it again"], k=rng.randrange(7)
        )
        paths.append(path)
        yield from ((conv_id, 3 * n, "ab"[n % 2], text) for n, text in enumerate(path))


@pytest.mark.parametrize("block_turns", [1, 3, 4, 50])
def test_trie_is_independent_of_block_size(spark, monkeypatch, block_turns):
    monkeypatch.setattr(prefix_trie, "STRETCH_BITS", 2)
    rows = list(make_branching_conversations(block_turns))
    trie = build_trie(make_df(spark, rows, TURN_SCHEMA), block_turns=block_turns)
    assert_rows(jobs.trie_report(trie), reference_trie(rows))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = make_random_text(1, 100_000)
    rows = [
        (c, n, "user", text) for c in (1, 2) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (3, 0, "user", ""),
        (4, 0, "user", None),
        (5, 0, None, "user"),
        (6, 0, "us", "er"),
    ]
    rows += [
        (7, None, "b", "x"),
        (7, -1, "a", "x"),
        (7, -1, "a", "x"),
        (7, -1, "a", "w"),
    ]
    rows += [(8, n, role, text) for n, (role, text) in enumerate(["bx", "aw", "ax"])]
    rows += [
        (9, 0, "a", long_text),
        (10, 0, "a", long_text),
        (11, 0, "a", long_text + "!"),
    ]
    rows += [(None, 0, "a", "nobody"), (12, 0, "a:", "b"), (13, 0, "a", ":b")]
    turns = with_conflicting_columns(
        make_df(spark, rows, TURN_SCHEMA), "depth node parent said slot stretch words"
    )
    trie = build_trie(turns, make_df(spark, [(0,), (1,), (None,)], "conv_id long"))
    assert_rows(jobs.trie_report(trie), reference_trie(rows, turnless=[0]))

    nodes = {row.node: row for row in trie.nodes.collect()}
    for row in nodes.values():
        if row.depth:
            parent = nodes[row.parent]
            assert (parent.depth, parent.conv_id) == (row.depth - 1, row.parent_conv_id)
    depths = {row.conv_id: nodes[row.node].depth for row in trie.ends.collect()}
    assert (len(depths), depths[0], depths[1], depths[7]) == (
        14,
        0,
        len(EDGE_CASE_TEXTS),
        4,
    )


def test_empty_input_returns_no_nodes(spark):
    assert jobs.trie_report(build_trie(make_df(spark, [], TURN_SCHEMA))).collect() == []


def test_digests_large_group_across_ranges_and_batches(spark, settings):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    groups = {"hot": range(-90_000, 90_000, 7), "one": [5], None: [10, 9]}
    rows = [(name, member) for name, ids in groups.items() for member in ids]
    digests = digest_ids(
        make_df(spark, rows, "name string, member long"), "name", "member"
    )
    assert_rows(digests, [(name, digest(ids)) for name, ids in groups.items()])


def test_job_matches_reference(spark, medium):
    rows = [tuple(row.values()) for row in load_rows(medium, "conversations")]
    assert_rows(jobs.conversation_trie(spark, medium), reference_trie(rows))
