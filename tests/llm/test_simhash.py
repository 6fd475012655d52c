import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from evenhand.llm import jobs, simhash
from evenhand.llm.components import component_roots
from evenhand.operators import sizing
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    get_physical_plan,
    make_random_text,
    load_rows,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 3, 1)) if words else []
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in starts]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints):
    groups = {key: {key} for key in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (
            (fingerprints[a] ^ fingerprints[b]) % 2**64
        ).bit_count() <= 4 and b not in groups[a]:
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    return {key: min(group) for key, group in groups.items()}


def flip_random_bits(value, n_bits, rng, among=range(63)):
    return value ^ sum(1 << bit for bit in rng.sample(among, n_bits))


def test_job_matches_reference_on_sample_data(spark, medium):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"]) for row in load_rows(medium)
    }
    components = reference_components(fingerprints)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in fingerprints
    ]
    assert_rows(jobs.near_duplicates(spark, medium), expected)


def test_fingerprint_handles_edge_case_texts_and_tied_bit_counts():
    for text in [*EDGE_CASE_TEXTS[1:], "a b c d e", make_random_text(1, 20_000)]:
        assert simhash.SimHash().fingerprint(
            text.encode()
        ) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("key_segments, chain_length", [(1, 5), (3, 4), (3, 7), (4, 2)])
def test_ring_filter_keeps_all_matches_with_few_false_positives(
    key_segments, chain_length
):
    scheme = simhash.SimHash(key_segments=key_segments, chain_length=chain_length)
    single_bits = [1 << bit for bit in range(64)]
    matching_diffs = [
        sum(bits) for n in range(5) for bits in combinations(single_bits, n)
    ]
    assert scheme.has_viable_chain(np.array(matching_diffs, np.uint64)).all()
    if chain_length > key_segments:
        random_diffs = np.random.default_rng(0).integers(
            2**64, size=10_000, dtype=np.uint64
        )
        assert (
            scheme.has_viable_chain(random_diffs & ~scheme.key_masks()[0]).mean() < 0.2
        )


def test_preserves_components_with_skewed_buckets_and_long_chains(
    spark, monkeypatch, settings
):
    monkeypatch.setattr(simhash, "SLICE_ROWS", 16)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    rng, chain = random.Random(2), [-(2**62) - 12345]
    while len(chain) < 100:
        chain.append(flip_random_bits(chain[-1], 4, rng))
    skewed_values = [flip_random_bits(0, 7, rng, among=range(30)) for _ in range(600)]
    fingerprints = make_df(
        spark, [(value,) for value in chain + skewed_values], "fingerprint long"
    )
    expected = reference_components({value: value for value in chain + skewed_values})
    assert 10 < len(set(expected.values())) < 600
    roots = component_roots(simhash.spanning_edges(fingerprints))
    assert_rows(
        roots, [(node, root) for node, root in expected.items() if node != root]
    )


@pytest.fixture
def tiled(monkeypatch):
    """Treat buckets with over 64 rows as hot and record the tiled row count of each search pass."""
    monkeypatch.setattr(simhash, "SLICE_ROWS", 64)
    monkeypatch.setattr(simhash, "MAX_SLICES", 1)
    row_counts = []
    original_link_tiles = simhash._link_tiles

    def link_tiles_spy(tiles, scheme):
        row_counts.append(tiles.count())
        return original_link_tiles(tiles, scheme)

    monkeypatch.setattr(simhash, "_link_tiles", link_tiles_spy)
    return row_counts


def test_links_outliers_to_large_component_and_skips_internal_pairs(spark, tiled):
    # An outlier at Hamming distance 4 matches exactly one member; at distance 5 it matches none.
    rng, group = random.Random(3), list(range(1024))
    outliers = [
        flip_random_bits(rng.choice(group), 4 + i % 2, rng, range(10, 63))
        for i in range(20)
    ]
    expected = reference_components({value: value for value in group + outliers})
    assert len(set(expected.values())) == 11
    fingerprints = make_df(spark, [(value,) for value in expected], "fingerprint long")
    roots = component_roots(simhash.spanning_edges(fingerprints))
    assert_rows(
        roots, [(node, root) for node, root in expected.items() if node != root]
    )
    slice_pass_count, outlier_pass_count = tiled
    assert outlier_pass_count < 2 * slice_pass_count


def test_skips_internal_pairs_of_all_large_components_in_bucket(spark, tiled):
    groups = [
        high_bits | low_bits
        for high_bits in (0, 0b11111 << 40, 0b11111 << 50)
        for low_bits in range(256)
    ]
    # The outlier differs in four segments from its only match, a member of the second group.
    outlier = groups[300] ^ 0b1111 << 20
    expected = reference_components({value: value for value in [*groups, outlier]})
    assert len(set(expected.values())) == 3
    fingerprints = make_df(spark, [(value,) for value in expected], "fingerprint long")
    roots = component_roots(simhash.spanning_edges(fingerprints))
    assert_rows(
        roots, [(node, root) for node, root in expected.items() if node != root]
    )
    slice_pass_count, outlier_pass_count = tiled
    assert outlier_pass_count < slice_pass_count / 10


def test_finds_components_of_path_and_star_graphs_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(sizing, "BROADCAST_ROWS", -1)
    edges = (
        [(i, i + 1) for i in range(12)]
        + [(500, i) for i in range(100, 900)]
        + [(50, 50)]
    )
    expected = [(i, 0) for i in range(1, 13)] + [(i, 100) for i in range(101, 900)]
    assert_rows(component_roots(make_df(spark, edges, "a long, b long")), expected)


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    long_text = make_random_text(1, 3000)
    other_text = make_random_text(2, 50)
    rows = [
        (3, long_text),
        (3, long_text),
        (9, long_text + " more"),
        (None, long_text),
        (3, other_text),
    ]
    rows += [(5, None), (4, " "), (None, "no id"), (None, "no id")]
    docs = with_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string"), "key first fingerprint"
    )
    groups = simhash.near_duplicate_groups(docs).select("doc_id", "component_id")
    assert_rows(
        groups, zip([row[0] for row in rows], [3, 3, 3, 3, 3, 4, 4, None, None])
    )
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated.select("doc_id", "text"),
        [(3, long_text), (3, other_text), (4, " "), (None, "no id")],
    )


def test_shuffles_texts_once(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_physical_plan(
        simhash.drop_near_duplicates(make_documents(spark, ["one"]))
    )
    assert plan.split("LocalTableScan")[0].count("Exchange hashpartitioning") == 1


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(make_documents(spark, [])).collect() == []
