"""Tests for SimHash fingerprints and near-duplicate groups against an all-pairs reference."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tallyboard.llm.components import connected_components
from tallyboard.llm.simhash import (
    RangeJoinConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    spanning_edges,
    tile_unresolved_cells,
)
from tests.llm.corpus import documents, prose, with_extra_columns
from tests.support.results import sort_records, rows, sorted_rows


def signed(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, 1)) if words]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    votes = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return signed(sum(1 << bit for bit in range(64) if 2 * votes[bit] > len(hashes)))


def find_close_pairs(fingerprints, max_bits):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_bits
    ]


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


@pytest.mark.parametrize(
    ("max_bits", "grid"),
    [
        (4, RangeJoinConfig()),
        (4, RangeJoinConfig(tile_points=16)),
        (4, RangeJoinConfig(area_points=1)),
        (3, RangeJoinConfig(8, 1, 32)),
        (0, RangeJoinConfig(5, 2)),
    ],
    ids=["default", "small tiles", "small areas", "byte segments", "equal only"],
)
def test_range_join_components_match_brute_force(spark, max_bits, grid):
    rng = random.Random(0)

    def flip_random_bits(bits, count):
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), count))

    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]
    fingerprints += [flip_random_bits(bits, rng.randint(1, 6)) for bits in fingerprints]
    fingerprints += [flip_random_bits(fingerprints[2], 3) for _ in range(150)]
    # These have the same popcount in every segment but differ in every bit.
    fingerprints += [int("01" * 32, 2), int("10" * 32, 2)]
    fingerprints = sorted(set(map(signed, fingerprints)))

    points_df = spark.createDataFrame(
        [(bits,) for bits in fingerprints], "fingerprint long"
    )
    edges = rows(spanning_edges(points_df.coalesce(2), max_bits, grid))
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_close_pairs(fingerprints, max_bits)
    )


def test_seven_replicas_per_point_cover_all_seventy_grids(
    spark, configure, monkeypatch
):
    # Each pair differs in four of the eight bands, so only the grid over the other four finds it.
    rng = random.Random(0)
    flip_masks = [
        sum(1 << 2 * band for band in bands) for bands in combinations(range(8), 4)
    ]
    pairs = [(bits := signed(rng.getrandbits(64)), bits ^ mask) for mask in flip_masks]
    fingerprints = [bits for pair in pairs for bits in pair]
    points_df = spark.createDataFrame(
        [(bits,) for bits in fingerprints], "fingerprint long"
    ).coalesce(2)
    map_in_arrow = type(points_df).mapInArrow
    shuffled_row_counts = []

    def map_in_arrow_spy(df, *args):
        shuffled_row_counts.append(df.count())
        return map_in_arrow(df, *args)

    monkeypatch.setattr(type(points_df), "mapInArrow", map_in_arrow_spy)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    edges = rows(spanning_edges(points_df, 4))
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, pairs
    )
    assert sum(shuffled_row_counts) == 7 * len(fingerprints)


def test_empty_input_produces_no_groups(spark):
    assert rows(near_duplicate_groups(documents(spark, []))) == []


def test_connects_close_pairs_across_blocks_of_skewed_cell(spark, as_if_large):
    # All have the same popcounts and thus share every cell; only 2n and 2n + 1 are two bits apart.
    fingerprints = [1 << (32 + n // 2) | 1 << n for n in range(16)]
    points_df = spark.createDataFrame(
        [(bits,) for bits in fingerprints], "fingerprint long"
    )
    edges = rows(spanning_edges(points_df.coalesce(2), 2, RangeJoinConfig(16, 1, 2)))
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, zip(fingerprints[::2], fingerprints[1::2])
    )


def test_component_is_tiled_with_singletons_but_not_with_itself(spark):
    component = range(2000)
    singletons = range(2000, 2025)
    records = [(cell, n, 0) for cell in (1, 2) for n in component] + [
        (2, n, n) for n in singletons
    ]
    points_df = spark.createDataFrame(
        records, "cell long, fingerprint long, root long"
    ).coalesce(2)
    tiled_rows = rows(
        tile_unresolved_cells(points_df, 10), "cell", "tile", "fingerprint"
    )
    tiles_by_point = defaultdict(set)
    for _, tile, n in tiled_rows:
        tiles_by_point[n].add(tile)
    assert {cell for cell, _, _ in tiled_rows} == {2}
    assert all(
        tiles_by_point[s] & tiles_by_point[n]
        for s in singletons
        for n in [*component, *singletons]
    )
    assert all(len(tiles_by_point[n]) == 3 for n in component)
    assert max(Counter(tile for _, tile, _ in tiled_rows).values()) < 50


def test_chain_and_star_components_use_smallest_node_as_root(spark, as_if_large):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(100, 400)] * 2,
        (70, 70),
    ]
    roots_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 400), 999], 100
    )
    assert dict(rows(roots_df)) == expected


def test_groups_match_reference_implementation(spark):
    long_text = prose("long", 2000)
    texts = [None, "", " \t", "One", "one", "ÉA b\xa0c", "éa B\x0bc d\ne", "a b " * 9]
    texts += [long_text, long_text.upper(), long_text + " end", "start " + long_text]
    records = [
        *enumerate([*texts, *map(prose, range(20))]),
        (3, "One"),
        (None, "one"),
        (None, "x"),
    ]
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in records]
    distinct = {bits for _, bits in fingerprints}
    components = find_connected_components(distinct, find_close_pairs(distinct, 4))

    def get_min_doc_id(bits):
        return min(
            {n for n, other in fingerprints if other in components[bits]} - {None},
            default=None,
        )

    docs_df = with_extra_columns(
        documents(spark, records), "fingerprint", "component_id", "member"
    )
    assert sorted_rows(near_duplicate_groups(docs_df)) == sort_records(
        (n, b, get_min_doc_id(b)) for n, b in fingerprints
    )
    assert get_min_doc_id(reference_fingerprint("start " + long_text)) == 8


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text = prose(0, 2000)
    records = [(5, text), (5, text), (None, text), (6, text + " end"), (5, prose(1))]
    records += [(None, prose(2)), (None, prose(2), "other"), (8, None), (9, "")]
    deduplicated_df = drop_near_duplicates(
        with_extra_columns(documents(spark, records), "_identity", "leader")
    )
    expected = [(5, text), (5, prose(1)), (8, None), (None, prose(2))]
    assert sorted_rows(deduplicated_df, "doc_id", "text") == sort_records(expected)
    assert "_identity" in deduplicated_df.columns
