"""The prefix trie of a set of conversations, built from blocks of turns.

Conversations that open alike need their shared turns stored, or run through a model, only once.
Each distinct sequence of first turns is a node, and the conversations that start so are its
*members*.

Conversations are cut into blocks of a fixed number of turns, and grouped by the digest of all
their blocks so far. Most distinct blocks share no first turn with a sibling, and stay one row: a
*run* of nodes with the same members. Only where siblings agree at first and diverge inside the
block is it refined into single turns and grouped again. Runs become nodes in the very last step.

Nothing walks the tree, so the number of jobs does not grow with its depth. A node is *owned* by
its smallest member, and a conversation owns the whole rest of its path from where it leaves all
smaller ones. Sums over a subtree are therefore sums over the members of its top.

Any node may have a third of all conversations as members or children, and any conversation a third
of all turns. Members are merged before each shuffle, children are salted, and a conversation is
handled in stretches. Prefixes are told apart by 128 bits, which rules out chance but not forgery.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenhand.functions.expressions import named_exprs
from evenhand.llm.batches import map_texts
from evenhand.llm.expressions import quoted_col, text_or_empty
from evenhand.operators.sizing import lookup_join, get_shuffle_partitions
from evenhand.sources.storage import scratch_table

# A conversation is sorted and joined in stretches of 2^16 turns.
STRETCH_BITS = 16

ROOT = "named_struct('high', 0L, 'low', 0L)"


class Trie(NamedTuple):
    """A prefix trie as two tables.

    Attributes:
        nodes: ``node`` and ``parent`` (digests); ``depth``; ``conv_id`` and ``parent_conv_id``
            (their smallest members); ``n_convs``, ``n_children``, and ``n_words`` of the last
            turn; and over the node's subtree, itself included, ``n_leaves`` and ``saved_tokens``:
            the words that all members but one need not repeat.
        ends: ``(conv_id, node)``: the node at which each conversation ends.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    block_turns: int = 4,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> Trie:
    """The trie of the conversations' sequences of role and text, from a textless root at depth 0.

    Ids and turn numbers are integers. Turns are ordered by number, null first, and ties by role
    and then text, so a repeated row is a turn said twice. A null role or text is empty, and a text
    of any length counts whole. Rows without an id are left out. Without any conversation there is
    no node, not even the root. No other column is read.

    Args:
        conversations: Ids of further conversations. One without turns ends at the root.
        block_turns: The turns in a block. It changes the cost, never the counts.
    """
    if block_turns < 1:
        raise ValueError("a block needs at least one turn")
    conv_id = quoted_col(id_col).cast("long").alias("conv_id")
    said = F.struct(
        text_or_empty(role_col).alias("role"), text_or_empty(text_col).alias("text")
    )
    rows = turns.select(
        conv_id, quoted_col(turn_col).cast("long").alias("turn"), said.alias("said")
    )
    rows = rows.filter("conv_id IS NOT NULL")
    ids = rows.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select(conv_id).dropna())

    blocks = scratch_table(_blocks(_digest_turns(rows), ids.distinct(), block_turns))
    groups = scratch_table(_distinct_blocks(blocks))
    runs = scratch_table(_with_parent_and_child_count(_aggregate_runs(groups)))
    paths = scratch_table(_paths(blocks, runs))
    nodes = _build_nodes(runs.join(_member_sums(blocks, groups, paths), "node"))
    return Trie(nodes, paths.select("conv_id", "node"))


def with_depth(turns: DataFrame, tie_breakers: Sequence[str]) -> DataFrame:
    """Adds ``depth``: a row's place from 1 within its ``conv_id``, by ``turn`` with null first."""
    stretch = F.coalesce(F.shiftright("turn", STRETCH_BITS), F.lit(-(2**63)))
    ones = turns.withColumn("depth", F.lit(1).cast("long"))
    return _with_running_totals(
        ones, stretch, ["turn", *tie_breakers], {"depth": "sum"}
    )


def _with_running_totals(
    rows: DataFrame, stretch: Column, order: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Replaces measures by their running ``sum`` or ``bit_xor`` along each conversation.

    Each stretch is sorted on its own, and opens with the total of the stretches before it.
    """
    rows = rows.withColumn("stretch", stretch)
    totals = {name: F.expr(f"{how}({name})") for name, how in measures.items()}
    earlier = Window.partitionBy("conv_id").orderBy("stretch")
    earlier = earlier.rowsBetween(Window.unboundedPreceding, -1)
    balances = (
        F.coalesce(t.over(earlier), F.lit(0)).alias(name) for name, t in totals.items()
    )
    openings = (
        rows.groupBy("conv_id", "stretch")
        .agg(*(total.alias(name) for name, total in totals.items()))
        .select("conv_id", "stretch", F.struct(*balances).alias("opening"))
    )
    so_far = Window.partitionBy("conv_id", "stretch").orderBy(*order)
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    combine = {"sum": lambda a, b: a + b, "bit_xor": lambda a, b: a.bitwiseXOR(b)}
    running = {
        name: combine[how](totals[name].over(so_far), F.col("opening")[name])
        for name, how in measures.items()
    }
    joined = rows.join(openings.hint("merge"), ["conv_id", "stretch"])
    return joined.withColumns(running).drop("stretch", "opening")


def _digest_turns(rows: DataFrame) -> DataFrame:
    """``(conv_id, depth, digest, words)``. A text is shuffled only if it has to break a tie."""
    slot = F.xxhash64("conv_id", "turn").alias("slot")
    ties = rows.groupBy(slot).agg(*named_exprs(n_tied="count(*)")).filter("n_tied > 1")
    read = map_texts(
        F.col("said.text"), _digest_and_word_count, "digest binary, words long"
    )
    with_role = "concat(read.digest, cast(said.role AS binary))"
    narrow = lookup_join(rows.select("*", slot), ties, ["slot"], "left").withColumn(
        "read", read
    )
    narrow = narrow.select(
        *"conv_id turn read.words".split(),
        *named_exprs(
            digest=f"unhex(left(sha2({with_role}, 256), 32))",
            tie="if(n_tied IS NULL, NULL, said)",
        ),
    )
    return with_depth(narrow, ["tie"]).select("conv_id", "depth", "digest", "words")


def _digest_and_word_count(text: bytes) -> tuple[bytes, int]:
    """Splitting bytes costs a fraction of matching each word by a regular expression."""
    return hashlib.sha256(text).digest(), len(text.split())


def _xor_prefix_digest(prefix: str, digests: str) -> str:
    """A prefix's digest with a block, or the start of one, put in or taken out again."""
    halves = (
        f"'{half}', {prefix}.{half} ^ xxhash64('{half}', depth, {digests})"
        for half in ("high", "low")
    )
    return f"named_struct({', '.join(halves)})"


def _total(words: str) -> str:
    return f"aggregate({words}, 0L, (total, n) -> total + n)"


def _blocks(turns: DataFrame, ids: DataFrame, block_turns: int) -> DataFrame:
    """A row per conversation and block, and one for its place at the root.

    ``depth`` is that of the block's first turn, and ``before`` counts the words ahead of it.
    ``parent`` and ``node`` are the digests of the conversation up to the block and through it.
    """
    cut = (
        turns.groupBy(
            "conv_id", *named_exprs(first=f"depth - (depth - 1) % {block_turns}")
        )
        .agg(
            *named_exprs(turns="sort_array(collect_list(struct(depth, digest, words)))")
        )
        .select(
            "conv_id",
            *named_exprs(depth="first", digests="turns.digest", words="turns.words"),
        )
        .select(
            "*",
            *named_exprs(
                own=_xor_prefix_digest(ROOT, "digests"), through=_total("words")
            ),
        )
    )
    chained = _with_running_totals(
        scratch_table(cut.select("*", "own.*").drop("own")),
        F.shiftright("depth", STRETCH_BITS),
        ["depth"],
        {"high": "bit_xor", "low": "bit_xor", "through": "sum"},
    ).withColumn("node", F.struct("high", "low"))
    blocks = chained.select(
        *"conv_id node depth digests words".split(),
        *named_exprs(
            parent=_xor_prefix_digest("node", "digests"),
            before=f"through - {_total('words')}",
        ),
    )
    root = named_exprs(
        node=ROOT, depth="0L", digests="array(X'')", words="array(0L)", before="0L"
    )
    return blocks.unionByName(ids.select("conv_id", *root), allowMissingColumns=True)


def _with_salt(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "salt", F.pmod("node.low", F.lit(get_shuffle_partitions(rows.sparkSession)))
    )


def _distinct_blocks(blocks: DataFrame) -> DataFrame:
    """Each distinct block with its members, and whether a sibling ``diverges`` inside it."""
    members = named_exprs(conv_id="min(conv_id)", n_convs="count(*)")
    groups = blocks.groupBy(*blocks.drop("conv_id").columns).agg(*members)
    # Blocks that share this hash by chance are only refined for nothing.
    groups = _with_salt(groups).withColumn(
        "start", F.expr("xxhash64(parent, digests[0])")
    )
    siblings = groups.groupBy("start", "salt").count()
    diverges = F.sum("count").over(Window.partitionBy("start")) > 1
    verdicts = siblings.select("start", "salt", diverges.alias("diverges"))
    return groups.join(verdicts.hint("merge"), ["start", "salt"]).drop("start", "salt")


def _split_divergent_blocks(groups: DataFrame, *measures: str) -> DataFrame:
    """A row for each block that stays whole, and for each turn of one where siblings diverge."""
    places = F.explode(F.expr("sequence(0, if(diverges, size(words) - 1, 0))"))
    return groups.withColumn("i", places).select(
        *named_exprs(
            parent=f"if(i = 0, parent, {_xor_prefix_digest('parent', 'slice(digests, 1, i)')})",
            node=f"if(diverges, {_xor_prefix_digest('parent', 'slice(digests, 1, i + 1)')}, node)",
            depth="depth + i",
            before=f"before + {_total('slice(words, 1, i)')}",
            words="if(diverges, slice(words, i + 1, 1), words)",
        ),
        *measures,
    )


def _aggregate_runs(groups: DataFrame) -> DataFrame:
    return (
        _split_divergent_blocks(groups, "conv_id", "n_convs")
        .groupBy("parent", "node", "depth", "before", "words")
        .agg(*named_exprs(conv_id="min(conv_id)", n_convs="sum(n_convs)"))
    )


def _with_parent_and_child_count(runs: DataFrame) -> DataFrame:
    """Adds the ``parent_conv_id`` of a run's first node and the ``n_children`` of its last."""
    runs = _with_salt(scratch_table(runs))
    litters = runs.filter("depth > 0").groupBy("parent", "salt").count()
    children = litters.groupBy(*named_exprs(node="parent")).agg(
        *named_exprs(n_children="sum(count)")
    )
    owners = runs.select(*named_exprs(parent="node", parent_conv_id="conv_id"))
    parents = litters.drop("count").join(owners.hint("merge"), "parent")
    return (
        runs.join(parents.hint("merge"), ["parent", "salt"], "left")
        .join(children.hint("merge"), "node", "left")
        .fillna({"n_children": 0})
        .drop("salt")
    )


def _paths(blocks: DataFrame, runs: DataFrame) -> DataFrame:
    """Each conversation's last ``node``, the ``leaves`` it owns and its ``shared`` words."""
    ends = blocks.groupBy("conv_id").agg(
        *named_exprs(
            node="named_struct('high', max_by(node.high, depth), 'low', max_by(node.low, depth))",
            last_depth="max(depth)",
            n_words=f"max(before + {_total('words')})",
        )
    )
    owned = runs.groupBy("conv_id").agg(
        *named_exprs(fork="min(before)", leaves="count_if(n_children = 0)")
    )
    return ends.join(owned.hint("merge"), "conv_id", "left").select(
        *"conv_id node last_depth".split(),
        *named_exprs(shared="coalesce(fork, n_words)", leaves="coalesce(leaves, 0)"),
    )


def _member_sums(blocks: DataFrame, groups: DataFrame, paths: DataFrame) -> DataFrame:
    """Each run's sums of its members' figures, gathered by block first like the runs themselves."""
    stretches = F.explode(
        F.sequence(F.lit(0), F.shiftright("last_depth", STRETCH_BITS))
    )
    figures = paths.select(
        "conv_id",
        stretches.alias("stretch"),
        "shared",
        "leaves",
        *named_exprs(owner_shared="shared"),
    )
    members = blocks.select(
        "conv_id", "node", F.shiftright("depth", STRETCH_BITS).alias("stretch")
    )
    sums = {
        "owner": "min(owner)",
        "owner_shared": "min_by(owner_shared, owner)",
        "shared": "sum(shared)",
        "leaves": "sum(leaves)",
    }
    by_block = (
        members.join(figures.hint("merge"), ["conv_id", "stretch"])
        .withColumnRenamed("conv_id", "owner")
        .groupBy("node")
        .agg(*named_exprs(**sums))
    )
    refined = _split_divergent_blocks(
        groups.join(by_block.hint("merge"), "node"), *sums
    )
    return refined.groupBy("node").agg(*named_exprs(**sums))


def _build_nodes(runs: DataFrame) -> DataFrame:
    """Each member but the owner saves what it has shared, less the words above the node."""
    above = f"(before + {_total('slice(words, 1, i)')})"
    return runs.select("*", F.posexplode("words").alias("i", "n_words")).select(
        *named_exprs(
            node=_inner_node("i"),
            parent=f"if(i = 0, parent, {_inner_node('i - 1')})",
            conv_id="conv_id",
            depth="depth + i",
            parent_conv_id="if(i = 0, parent_conv_id, conv_id)",
            n_convs="n_convs",
            n_children="if(i = size(words) - 1, n_children, 1)",
            n_words="n_words",
            n_leaves="leaves",
            saved_tokens=f"shared - owner_shared - (n_convs - 1) * {above}",
        )
    )


def _inner_node(place: str) -> str:
    """A run has the digest of its last node, from which those of the others are derived."""
    return f"if({place} = size(words) - 1, node, {_xor_prefix_digest('node', f'node, {place}')})"
