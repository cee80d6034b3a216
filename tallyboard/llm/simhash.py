"""SimHash near-duplicate detection using a range join on per-segment bit counts.

Each fingerprint is split into segments and embedded as a point whose coordinates are the segments'
bit counts. Flipping one bit changes one coordinate by one, so Manhattan distance is a lower bound
on Hamming distance and can prune candidate pairs without false negatives.

Bit counts concentrate around their mean, so a single coarse grid would put nearly all points in
adjacent cells. The join uses unit cells on subspaces instead. The axes are split into ``max_bits +
shared_bands`` bands. Points within ``max_bits`` of each other differ in at most that many bands, so
they share a cell in at least one grid over ``shared_bands`` bands. Pairs within a cell are filtered
by the Manhattan bound and then by exact Hamming distance. Each task emits only a spanning forest of
the edges it finds, and points already known to be connected are not compared again, so the cost of
a large near-duplicate cluster is linear in its size.

Grids that share two bands form a *family*, and their cells nest within the *areas* of the coarser
grid over those two bands. Each point is therefore shuffled once per family rather than once per
grid: 7 times instead of 70 by default.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tallyboard.functions.columns import column_named, unique_column_name
from tallyboard.llm.components import connected_components, union_components
from tallyboard.llm.tasks import Batches, apply_bytes_udf, ship_code
from tallyboard.operators.joins import HotKeys, lookup_join
from tallyboard.session import materialize, shuffle_partitions

BITS = 64
HASH_SEED = 42

Families = dict[int, list[int]]
"""Maps each family's area bitmask to the cell bitmasks of its grids."""

RowPairs = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class RangeJoinConfig:
    """Partitioning settings for the range join. They do not affect which fingerprints match.

    Narrower segments and more shared bands produce sparser cells; more bands also mean more grids.
    A cell with well over ``tile_points`` points is salted into blocks of about that size, and an
    area with well over ``area_points`` points is partitioned by cell.
    """

    segment_bits: int = 2
    shared_bands: int = 4
    tile_points: int = 1024
    area_points: int = 1 << 17


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_bits: int = 4,
    config: RangeJoinConfig = RangeJoinConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every input row.

    Fingerprints match if their Hamming distance is at most ``max_bits``. Each connected component
    is labelled with its smallest id, which is null only if all of its ids are null. Null or blank
    text has fingerprint 0 and is matched like any other. Texts are not truncated, and duplicate
    rows are preserved. Empty input produces empty output, and other columns are not read.
    """
    fingerprints = docs.select(
        col(id_col).alias("member"), fingerprint(docs, text_col, shingle_words)
    )
    return _group(fingerprints, max_bits, config).toDF(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_bits: int = 4,
    config: RangeJoinConfig = RangeJoinConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``near_duplicate_groups`` component.

    The row with the smallest id is kept, with nulls last and ties broken by a content hash.
    Identical rows are deduplicated.
    """
    hashable_cols = [
        (
            to_json(column_named(name))
            if "map<" in dtype or "variant" in dtype
            else column_named(name)
        )
        for name, dtype in docs.dtypes
    ]
    row_key = struct(
        col(id_col).isNull().alias("unnamed"),
        col(id_col).alias("id"),
        xxhash64(*hashable_cols).alias("content"),
    )
    fingerprints = docs.select(
        row_key.alias("member"), fingerprint(docs, text_col, shingle_words)
    )
    key_col = unique_column_name("_identity", docs.columns)
    canonical_keys = (
        _group(fingerprints, max_bits, config)
        .select(col("leader").alias(key_col))
        .distinct()
    )
    distinct_rows = docs.withColumn(key_col, row_key).dropDuplicates([key_col])
    return distinct_rows.join(canonical_keys, key_col, "left_semi").drop(key_col)


def fingerprint(
    docs: DataFrame, text_col: str = "text", shingle_words: int = 4
) -> Column:
    """Compute the 64-bit SimHash of a text column as a long.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles. Text is split on
    ASCII whitespace, and only A-Z is lowercased. Repeated shingles count each time, and a text with
    fewer than ``shingle_words`` words forms a single shingle.
    """
    compute = partial(_compute_fingerprints, shingle_words)
    return apply_bytes_udf(docs.sparkSession, text_col, compute, "long").alias(
        "fingerprint"
    )


def spanning_edges(
    points: DataFrame, max_bits: int, config: RangeJoinConfig = RangeJoinConfig()
) -> DataFrame:
    """Return edges ``a, b`` connecting each distinct ``fingerprint`` to all within ``max_bits``.

    Tasks receive whole areas and split them into cells locally. Only *hot* areas, which are
    oversized or contain a hot cell, are split before the shuffle.

    Hot cells are salted into blocks that are first matched independently. The salt differs per
    grid, so this pass already connects most of a near-duplicate cluster. A second join then
    compares the points outside a cell's largest component against the whole cell.
    """
    ship_code(points.sparkSession)
    families = _subspace_masks(max_bits, config)
    areas = _assign_areas(points, families, config)
    hot_cells = _find_hot_keys(
        _assign_cells(areas, families), ["area", "cell"], config.tile_points
    )
    hot_areas = hot_cells.select("area").union(
        _find_hot_keys(areas, ["area"], config.area_points).select("area")
    )
    if hot_areas.isEmpty():
        return _build_area_edges(areas, families, max_bits, config)

    hot_areas = materialize(hot_areas.distinct())
    hot_join_keys = HotKeys(areas, ["area"])
    regular_areas = lookup_join(areas, hot_areas, ["area"], "left_anti", hot_join_keys)
    cells = _assign_cells(
        lookup_join(areas, hot_areas, ["area"], "left_semi", hot_join_keys), families
    )
    salt = pmod(xxhash64("cell", "fingerprint"), coalesce("blocks", lit(1)))
    cells_with_blocks = lookup_join(
        cells.drop("area"), hot_cells.drop("area"), ["cell"], "left"
    )
    edges = _build_tile_edges(
        cells_with_blocks.withColumn("tile", xxhash64("cell", salt)),
        "fingerprint",
        max_bits,
    )
    edges = edges.union(_build_area_edges(regular_areas, families, max_bits, config))
    if hot_cells.isEmpty():
        return edges
    roots = connected_components(edges).toDF("fingerprint", "root")
    hot_cell_points = cells_with_blocks.filter(col("blocks").isNotNull()).drop("blocks")
    with_roots = hot_cell_points.join(roots, "fingerprint", "left")
    with_roots = materialize(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    return _build_tile_edges(
        tile_unresolved_cells(with_roots, config.tile_points), "root", max_bits
    ).union(roots)


def tile_unresolved_cells(points: DataFrame, tile_points: int) -> DataFrame:
    """Replicate ``cell, fingerprint, root`` rows so a cell's different roots share a ``tile``.

    Each cell's largest component and its remaining points are hashed into separate blocks of about
    ``tile_points`` rows. A tile pairs a block of remaining points with one other block, so a cell
    with a single component produces no tiles.
    """
    component_sizes = points.groupBy("cell", "root").count()
    max_size = F.max("count")
    layout = component_sizes.groupBy("cell").agg(
        max_by("root", struct("count", "root")).alias("main_root"),
        ceil(max_size / tile_points).alias("main_blocks"),
        ceil((F.sum("count") - max_size) / tile_points).alias("stray_blocks"),
    )
    is_outside_main = col("root") != col("main_root")
    point_hash = xxhash64("fingerprint")
    # Block ids count down from -1 for the largest component and up from 0 for the other points.
    block_id = when(is_outside_main, pmod(point_hash, "stray_blocks")).otherwise(
        -1 - pmod(point_hash, "main_blocks")
    )
    first_block = when(is_outside_main, -col("main_blocks")).otherwise(0)
    return (
        lookup_join(points, materialize(layout.filter("stray_blocks > 0")), ["cell"])
        .withColumn("other", explode(sequence(first_block, col("stray_blocks") - 1)))
        .filter(col("other") != block_id)
        .withColumn(
            "tile",
            xxhash64("cell", least(block_id, "other"), greatest(block_id, "other")),
        )
        .select("tile", *points.columns)
    )


def _group(
    fingerprints: DataFrame, max_bits: int, config: RangeJoinConfig
) -> DataFrame:
    """Add ``leader``, the component's smallest member, to each ``member, fingerprint`` row."""
    fingerprints = materialize(fingerprints)
    points = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("member").alias("first"))
    )
    roots = connected_components(spanning_edges(points, max_bits, config))
    with_roots = points.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
    with_roots = materialize(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    leaders = materialize(
        with_roots.groupBy("root").agg(F.min("first").alias("leader"))
    )
    leader_lookup = materialize(
        lookup_join(with_roots, leaders, ["root"]).select("fingerprint", "leader")
    )
    return lookup_join(fingerprints, leader_lookup, ["fingerprint"]).select(
        "member", "fingerprint", "leader"
    )


def _compute_fingerprints(shingle_words: int, texts: pa.BinaryArray) -> pa.Array:
    fingerprint_bits = np.zeros((len(texts), BITS), bool)
    for bits, text in zip(fingerprint_bits, texts.to_pylist()):
        words = text.lower().split()
        shifted = [
            islice(words, start, None)
            for start in range(min(shingle_words, len(words)))
        ]
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(0, np.uint32)
        )
        bits[:] = bit_counts > len(hashes) // 2
    return pa.array(np.packbits(fingerprint_bits).view(np.int64))


def _segment_counts(config: RangeJoinConfig) -> Column:
    """Replace each fingerprint segment with the unary encoding of its bit count.

    With this encoding, the Manhattan distance between two points is the bit count of their XOR.
    """
    if not 0 < config.segment_bits <= BITS // 2:
        raise ValueError(f"A segment has 1 to {BITS // 2} bits")
    mask = 2**config.segment_bits - 1
    one = lit(1).cast("long")
    unary_counts = []
    for shift in range(0, BITS, config.segment_bits):
        bit_count = F.bit_count(
            shiftrightunsigned("fingerprint", shift).bitwiseAND(mask)
        )
        unary_counts.append(
            shiftleft(call_function("shiftleft", one, bit_count) - 1, shift)
        )
    return reduce(lambda left, right: left.bitwiseOR(right), unary_counts)


def _subspace_masks(max_bits: int, config: RangeJoinConfig) -> Families:
    """Return the bitmask of each grid's axes as a signed long, grouped by family.

    Among any *n* band indices, two differ by a multiple of *n* - 1. There are few such pairs, and
    the first one in a grid determines its family.
    """
    shifts = range(0, BITS, config.segment_bits)
    bands = max_bits + config.shared_bands
    if bands > len(shifts):
        raise ValueError(f"{len(shifts)} segments cannot make {bands} bands")
    axis_masks = [(2**config.segment_bits - 1) << shift for shift in shifts]
    band_masks = [sum(axis_masks[band::bands]) for band in range(bands)]

    def combine_masks(band_ids: Iterable[int]) -> int:
        return int(
            np.uint64(sum(band_masks[band] for band in band_ids) % 2**BITS).view(
                np.int64
            )
        )

    families = {}
    for band_ids in combinations(range(bands), config.shared_bands):
        pairs = (
            (a, b)
            for a, b in combinations(band_ids, 2)
            if (b - a) % (len(band_ids) - 1) == 0
        )
        families.setdefault(combine_masks(next(pairs, band_ids)), []).append(
            combine_masks(band_ids)
        )
    return families


def _assign_areas(
    points: DataFrame, families: Families, config: RangeJoinConfig
) -> DataFrame:
    """Return a ``fingerprint, point, family, area`` row per fingerprint and family."""
    # Each point can fan out to one row per grid, so input size is a poor guide to parallelism.
    repartitioned = points.select("fingerprint").repartition(
        shuffle_partitions(points.sparkSession)
    )
    embedded = materialize(repartitioned.withColumn("point", _segment_counts(config)))
    exploded = embedded.withColumn("family", explode(_long_array(families)))
    return exploded.withColumn("area", _place(col("point"), "family"))


def _assign_cells(areas: DataFrame, families: Families) -> DataFrame:
    """Explode each row into an ``area, cell, point, fingerprint`` row per grid in its family."""
    mask_exprs = [
        when(col("family") == family, _long_array(masks))
        for family, masks in families.items()
    ]
    return areas.withColumn("mask", explode(coalesce(*mask_exprs))).select(
        "area", _place(col("point"), "mask").alias("cell"), "point", "fingerprint"
    )


def _place(point: Column, mask_col: str) -> Column:
    return xxhash64(mask_col, point.bitwiseAND(col(mask_col)))


def _long_array(values: Iterable[int]) -> Column:
    return array([lit(value).cast("long") for value in values])


def _find_hot_keys(df: DataFrame, keys: list[str], block_size: int) -> DataFrame:
    """Estimate hot ``keys`` and their ``blocks`` counts by sampling; affects only partitioning."""
    sample_modulus = max(block_size // 16, 1)
    return materialize(
        df.filter(pmod(F.hash("fingerprint"), lit(sample_modulus)) == 0)
        .groupBy(*keys)
        .agg(ceil(F.count("*") * sample_modulus / block_size).alias("blocks"))
        .filter(col("blocks") > 2)
    )


def _build_area_edges(
    areas: DataFrame, families: Families, max_bits: int, config: RangeJoinConfig
) -> DataFrame:
    """Build edges ``a, b`` connecting matching fingerprints within each cell of each area."""
    # Points and areas are cheaper to recompute than to shuffle.
    point = _segment_counts(config)
    return (
        areas.select("family", "fingerprint")
        .repartition(shuffle_partitions(areas.sparkSession), _place(point, "family"))
        .withColumn("point", point)
        .select(
            _place(col("point"), "family").alias("area"),
            "family",
            "point",
            "fingerprint",
        )
        .sortWithinPartitions("family", "area")
        .mapInArrow(partial(_iter_area_edges, families, max_bits), "a long, b long")
    )


def _build_tile_edges(tiles: DataFrame, node_col: str, max_bits: int) -> DataFrame:
    """Build edges ``a, b`` connecting the ``node_col`` values of matching points per ``tile``."""
    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .select("tile", "point", "fingerprint", col(node_col).alias("node"))
        .mapInArrow(partial(_iter_tile_edges, max_bits), "a long, b long")
    )


def _iter_area_edges(families: Families, max_bits: int, batches: Batches) -> Batches:
    for rows in _iter_complete_groups(batches):
        for family in np.unique(rows[1]):
            _, _, points, fingerprints = rows[:, rows[1] == family]
            masks = families[family]
            pairs_by_grid = (
                _find_close_pairs(points & mask, points, fingerprints, max_bits)
                for mask in masks
            )
            yield _spanning_forest(fingerprints, chain.from_iterable(pairs_by_grid))


def _iter_tile_edges(max_bits: int, batches: Batches) -> Batches:
    for tiles, points, fingerprints, node_ids in _iter_complete_groups(batches):
        yield _spanning_forest(
            node_ids, _find_close_pairs(tiles, points, fingerprints, max_bits)
        )


def _iter_complete_groups(batches: Batches) -> Iterator[np.ndarray]:
    """Rechunk four-column batches, splitting only where the first column's value changes."""
    pending = np.empty((4, 0), np.int64)
    for batch in batches:
        rows = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        last_group_start = np.argmax(rows[0] == rows[0, -1])
        yield rows[:, :last_group_start]
        pending = rows[:, last_group_start:]
    yield pending


def _find_close_pairs(
    cells: np.ndarray, points: np.ndarray, fingerprints: np.ndarray, max_bits: int
) -> RowPairs:
    """Yield index pairs of same-cell rows within ``max_bits``, one row lag at a time."""
    order = np.argsort(cells)
    cells = cells[order]
    points = points[order]
    fingerprints = fingerprints[order]
    rows = np.flatnonzero(cells[:-1] == cells[1:])
    cell_end = np.searchsorted(cells, cells[rows], "right")
    for lag in count(1):
        in_cell = rows + lag < cell_end
        rows, cell_end = rows[in_cell], cell_end[in_cell]
        if not len(rows):
            break
        candidates = rows[
            _hamming_distance(points[rows], points[rows + lag]) <= max_bits
        ]
        matches = candidates[
            _hamming_distance(fingerprints[candidates], fingerprints[candidates + lag])
            <= max_bits
        ]
        yield order[matches], order[matches + lag]


def _spanning_forest(node_ids: np.ndarray, pairs: RowPairs) -> pa.RecordBatch:
    """Return a minimal set of edges ``a, b`` connecting the ``node_ids`` of all paired rows."""
    nodes, node_indices = np.unique(node_ids, return_inverse=True)
    labels = np.arange(len(nodes))
    for left, right in pairs:
        union_components(labels, node_indices[left], node_indices[right])
    non_roots = np.flatnonzero(labels != np.arange(len(nodes)))
    return pa.record_batch({"a": nodes[non_roots], "b": nodes[labels[non_roots]]})


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))
