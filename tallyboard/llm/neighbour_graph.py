"""Approximate nearest neighbours by cosine similarity, using NN-descent and greedy beam search.

NN-descent starts from random neighbours and refines them on the principle that a neighbour's
neighbour is likely a neighbour. Each iteration is a series of joins: a node's forward and reverse
neighbours form its group (the ``circle`` column), their vectors are joined in, group members are
compared pairwise, and each node keeps its best candidates. Groups are processed in blocks of bounded
size, and each vector is shuffled to a block once, however many of the block's groups it belongs to.

Rows with identical vectors are deduplicated into one node, so duplicates neither skew tasks nor
dominate the graph. Near-duplicates remain distinct nodes that half precision cannot rank, so a
table with a cluster of them is indexed and searched in double precision.
"""

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_min,
    array_remove,
    array_size,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    inline,
    lit,
    pmod,
    sqrt,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from tallyboard.llm import neighbour_blocks
from tallyboard.llm.neighbour_blocks import DOUBLE, HALF_PRECISION, Precision
from tallyboard.llm.tasks import ship_code
from tallyboard.llm.vectors import (
    top_k_matches,
    hash_to_block,
    dot,
    group_into_blocks,
    cross_join_blocks,
    filter_valid_vectors,
)
from tallyboard.operators.joins import lookup_join
from tallyboard.session import write_and_reread

# Maximum number of nodes whose edges a block of searches fetches in one step.
_BEAM_SLOTS_PER_BLOCK = 8192
_NUM_ENTRY_POINTS = 4
_NUM_SHORTCUTS = 4
_COSINE_SENTINEL = -2.0
_ROUNDING_TOLERANCE = 1e-12
# Above this similarity, half-precision error (a few millionths) is as large as the gaps between scores.
_NEAR_DUPLICATE_COSINE = 1 - 1e-4


@dataclass(frozen=True)
class NeighbourGraph:
    """A graph index: ``nodes`` has ``node, unit, links``; ``members`` has each row's ``id, vector, node``."""

    nodes: DataFrame
    members: DataFrame
    size: int
    width: int
    precision: Precision


def build_neighbour_graph(
    df: DataFrame,
    degree: int = 48,
    convergence_threshold: float = 0.1,
    block_nodes: int = 4096,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> NeighbourGraph:
    """Build a graph with ``degree`` forward and up to ``degree`` reverse neighbours per node.

    All non-zero vectors that pass ``filter_valid_vectors`` are indexed. NN-descent stops once the
    fraction of edges replaced in an iteration is at most ``convergence_threshold``. A few of the
    initial random edges are kept as shortcuts between clusters. Shorter vectors are zero-padded.
    Other columns are not read.
    """
    members = write_and_reread(_filter_nonzero_vectors(df, vec_id, vector))
    num_nodes, dim = members.agg(
        count_distinct("node"), F.max(F.size("vector"))
    ).first()
    num_blocks = _block_count(df, num_nodes, block_nodes)
    deduplicated = members.dropDuplicates(["node"]).coalesce(num_blocks)
    for precision in (HALF_PRECISION, DOUBLE):
        unit_vectors = deduplicated.select(
            "node", _unit_vector_column(df, dim, precision)
        )
        if result := _run_nn_descent(
            unit_vectors,
            num_nodes,
            degree,
            convergence_threshold,
            num_blocks,
            precision,
        ):
            break

    initial_graph, graph = result
    shortcuts = initial_graph.selectExpr(
        "node circle", f"explode(slice(others, 1, {_NUM_SHORTCUTS})) node"
    )
    edges = _assign_neighbour_groups(graph, degree).drop("fresh").unionByName(shortcuts)
    adjacency = edges.repartition("circle").groupBy("circle").agg(collect_set("node"))
    # Add a self-loop so that expanding an entry point also scores it.
    links = array_append(coalesce("links", _empty_array("long")), col("node")).alias(
        "links"
    )
    nodes = graph.join(adjacency.toDF("node", "links"), "node", "left").select(
        "node", "unit", links
    )
    nodes = write_and_reread(nodes.coalesce(num_blocks))
    return NeighbourGraph(nodes, members, num_nodes, dim or 1, precision)


def search_graph(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 5,
    beam: int = 128,
    min_recall: float = 0.95,
    recall_sample_size: int = 1000,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as ``query_id, rank, vec_id, score``.

    Each search starts from a few fixed entry points, plus the query's own node if it is in the
    graph. It keeps the top ``beam`` nodes seen and expands them until no better node is found. All
    searches advance together, as one join per step. Rows in the final beam are reranked by exact
    cosine similarity in double precision, with ties going to the smaller id.

    Larger tables need a wider beam, so recall is measured on up to ``recall_sample_size`` queries.
    While it is below ``min_recall``, all queries are rerun with twice the beam width.

    Queries are filtered in the same way as indexed rows, and the row with a query's own id is
    excluded. If there are fewer than ``k`` candidates, all are returned, so an empty graph or query
    set yields no rows.
    """
    valid_queries = write_and_reread(_filter_nonzero_vectors(queries, vec_id, vector))
    recall_sample = valid_queries.orderBy(xxhash64("id")).limit(recall_sample_size)
    # Rows of the same node tie, so only the first k are needed, plus one to allow for a self-match.
    row_number = F.row_number().over(Window.partitionBy("node").orderBy("id"))
    candidates = graph.members.withColumn("place", row_number).filter(
        col("place") <= k + 1
    )
    candidates = write_and_reread(candidates)
    beam = max(beam, k + 1)
    while True:
        matches = write_and_reread(
            _rank(_walk(graph, valid_queries, beam), candidates, valid_queries, k)
        )
        recall = measure_recall(
            graph, recall_sample, matches, k, vec_id="id", vector="vector"
        )
        if recall >= min_recall:
            return matches
        if beam >= graph.size:
            raise RuntimeError(
                f"Recall stays at {recall:.3f}; the graph needs a higher degree"
            )
        beam *= 2


def measure_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    matches: DataFrame,
    k: int = 5,
    block_size: int = 2048,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> float:
    """Compute recall@k of ``matches`` against a brute-force search, for tuning ``beam``.

    Every query block is compared with every row block, so limit this to a few thousand queries. A
    match as close as the last true neighbour is a hit. Recall is 1 if there are no true neighbours.
    """
    valid_queries = write_and_reread(_filter_nonzero_vectors(queries, vec_id, vector))
    row_blocks = group_into_blocks(graph.members, block_size, "rows")
    score_tiles = partial(neighbour_blocks.nearest_in_tiles, k)
    scored = cross_join_blocks(
        *row_blocks, *group_into_blocks(valid_queries, block_size, "queries")
    ).mapInArrow(score_tiles, "query_id long, vec_id long, score double")
    ground_truth = (
        top_k_matches(scored, k)
        .groupBy("query_id")
        .agg(collect_list("score").alias("true"))
    )
    match_scores = matches.groupBy("query_id").agg(collect_list("score").alias("found"))
    hits = F.filter(
        "found", lambda score: score >= array_min("true") - _ROUNDING_TOLERANCE
    )
    recall = try_divide(zeroifnull(F.sum(array_size(hits))), F.sum(F.size("true")))
    return (
        ground_truth.join(match_scores, "query_id", "left")
        .agg(coalesce(recall, lit(1.0)))
        .first()[0]
    )


def _filter_nonzero_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    node_id = xxhash64(col("vector").cast("array<double>"))
    norm = sqrt(dot("vector", "vector"))
    valid_vectors = filter_valid_vectors(df, vec_id, vector).withColumns(
        {"node": node_id, "norm": norm}
    )
    return valid_vectors.filter(col("norm") > 0)


def _run_nn_descent(
    unit_vectors: DataFrame,
    num_nodes: int,
    degree: int,
    convergence_threshold: float,
    num_blocks: int,
    precision: Precision,
) -> tuple[DataFrame, DataFrame] | None:
    """Run NN-descent to convergence and return the graphs from the first and last iterations.

    In half precision, return ``None`` as soon as all neighbours of any node are its near-duplicates.
    """
    empty_columns = [
        *_empty_neighbour_columns(precision),
        _empty_array("boolean").alias("fresh"),
    ]
    graph = write_and_reread(unit_vectors.select("*", *empty_columns))
    memberships = _assign_random_groups(graph, num_nodes // (2 * degree) + 1)
    initial_graph = graph = write_and_reread(
        _refine_graph(graph, memberships, degree, num_blocks, precision)
    )
    fresh_count_expr = zeroifnull(F.sum(F.size(array_remove("fresh", False))))
    near_duplicate_count_expr = count_if(
        get("scores", degree - 1) > _NEAR_DUPLICATE_COSINE
    )
    while True:
        fresh_count, near_duplicate_count = graph.agg(
            fresh_count_expr, near_duplicate_count_expr
        ).first()
        if near_duplicate_count and precision == HALF_PRECISION:
            return None
        if fresh_count <= convergence_threshold * degree * num_nodes:
            return initial_graph, graph
        memberships = _assign_neighbour_groups(graph, degree)
        graph = write_and_reread(
            _refine_graph(graph, memberships, degree, num_blocks, precision)
        )


def _assign_random_groups(graph: DataFrame, num_groups: int) -> DataFrame:
    """Return ``circle, node, fresh`` with each node in two random groups, to connect the graph."""
    group_ids = [
        seed * num_groups + pmod(xxhash64("node", lit(seed)), num_groups)
        for seed in range(2)
    ]
    group_id = explode(array(group_ids)).alias("circle")
    return graph.select(group_id, "node", lit(True).alias("fresh"))


def _assign_neighbour_groups(graph: DataFrame, degree: int) -> DataFrame:
    """Return ``circle, node, fresh`` for each node's forward and nearest reverse neighbours.

    Tasks limit reverse edges to ``degree`` before the shuffle, so hub nodes do not cause skew.
    """
    edges = graph.select("node", inline(arrays_zip("others", "scores", "fresh")))
    rank = F.row_number().over(
        Window.partitionBy("others").orderBy(desc("scores"), "node")
    )
    reverse = edges.withColumn("rank", rank).filter(col("rank") <= degree)
    forward = edges.selectExpr("node circle", "others node", "fresh")
    return forward.unionByName(reverse.selectExpr("others circle", "node", "fresh"))


def _refine_graph(
    graph: DataFrame,
    memberships: DataFrame,
    degree: int,
    num_blocks: int,
    precision: Precision,
) -> DataFrame:
    """Run one NN-descent iteration, aggregating memberships first so even a hub has one row per block."""
    threshold = coalesce(get("scores", degree - 1), lit(_COSINE_SENTINEL))
    neighbour_schema = f"others array<long>, scores array<{precision.sql}>"
    candidates = (
        memberships.withColumn("block", hash_to_block("circle", num_blocks))
        .repartition("node", "block")
        .groupBy("node", "block")
        .agg(collect_list(struct("circle", "fresh")).alias("seats"))
        .join(graph.select("node", "unit", threshold.alias("bar")), "node")
        .groupBy("block")
        .applyInArrow(
            lambda block: neighbour_blocks.run_local_join(block, degree, precision),
            f"node long, {neighbour_schema}",
        )
        .coalesce(num_blocks)
    )
    node_block = hash_to_block("node", num_blocks)
    grouped_nodes, grouped_candidates = (
        df.withColumn("block", node_block).groupBy("block")
        for df in (graph, candidates)
    )
    refined = grouped_nodes.cogroup(grouped_candidates).applyInArrow(
        lambda nodes, candidates: neighbour_blocks.merge_neighbour_candidates(
            nodes, candidates, degree
        ),
        f"node long, unit binary, {neighbour_schema}, fresh array<boolean>",
    )
    return refined.coalesce(num_blocks)


def _walk(graph: NeighbourGraph, queries: DataFrame, beam: int) -> DataFrame:
    """Run beam search and return each query's final beam as ``query_id, node``."""
    num_blocks = _block_count(queries, queries.count() * beam, _BEAM_SLOTS_PER_BLOCK)
    entry_points = [
        row.node
        for row in graph.nodes.select("node").orderBy("node").take(_NUM_ENTRY_POINTS)
    ]
    searches = queries.select(
        col("id").alias("query_id"),
        hash_to_block("id", num_blocks),
        _unit_vector_column(queries, graph.width, graph.precision),
        *_empty_neighbour_columns(graph.precision),
        array("node", *map(lit, entry_points)).alias("pending"),
    )
    while not searches.filter(F.size("pending") > 0).isEmpty():
        searches = write_and_reread(
            _run_search_step(searches, graph, beam).coalesce(num_blocks)
        )
    return searches.select("query_id", explode("others").alias("node"))


def _rank(
    beams: DataFrame, candidates: DataFrame, queries: DataFrame, k: int
) -> DataFrame:
    similarity = try_divide(dot("target", "vector"), col("target_norm") * col("norm"))
    scored = (
        lookup_join(beams, candidates, ["node"])
        .join(
            queries.selectExpr("id query_id", "vector target", "norm target_norm"),
            "query_id",
        )
        .filter(col("id") != col("query_id"))
        .select("query_id", col("id").alias("vec_id"), similarity.alias("score"))
    )
    return top_k_matches(scored, k)


def _run_search_step(
    searches: DataFrame, graph: NeighbourGraph, beam: int
) -> DataFrame:
    nodes, precision = graph.nodes, graph.precision

    def fetch_nodes(df: DataFrame, node_ids_col: str, value_col: str) -> DataFrame:
        requests = df.select("block", explode(node_ids_col).alias("node")).distinct()
        return requests.toDF("block", "node").join(
            nodes.select("node", value_col), "node"
        )

    link_rows = fetch_nodes(searches, "pending", "links")
    # Use empty lists because Arrow takes quadratic time to write consecutive null lists.
    vector_rows = fetch_nodes(link_rows, "links", "unit").withColumn(
        "links", _empty_array("long")
    )
    fetched = link_rows.unionByName(vector_rows, allowMissingColumns=True)
    return (
        searches.groupBy("block")
        .cogroup(fetched.groupBy("block"))
        .applyInArrow(
            lambda block, node_rows: neighbour_blocks.advance_beam_searches(
                block, node_rows, beam, precision
            ),
            "query_id long, block long, unit binary,"
            f" others array<long>, scores array<{precision.sql}>, pending array<long>",
        )
    )


def _unit_vector_column(df: DataFrame, dim: int, precision: Precision) -> Column:
    ship_code(df.sparkSession)

    @arrow_udf("binary")
    def pack_vectors(vectors: pa.Array) -> pa.Array:
        return neighbour_blocks.pack_unit_vectors(vectors, dim, precision)

    return pack_vectors("vector").alias("unit")


def _block_count(df: DataFrame, num_items: int, block_size: int) -> int:
    """Return a block count large enough to bound the block size and use every core."""
    return max(
        num_items // block_size + 1, 2 * df.sparkSession.sparkContext.defaultParallelism
    )


def _empty_neighbour_columns(precision: Precision) -> list[Column]:
    return [
        _empty_array("long").alias("others"),
        _empty_array(precision.sql).alias("scores"),
    ]


def _empty_array(element_type: str) -> Column:
    return array().cast(f"array<{element_type}>")
