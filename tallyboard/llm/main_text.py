"""Extract the main text of web pages by diffing each page against nearby URLs on the same host.

Pages with similar paths share a template, so lines they have in common, in the same order, are
boilerplate and the rest is the article. Diffing cannot detect boilerplate that varies between
pages, such as adverts and comments; ``extract_page_text`` first drops any that markup identifies.

Only page outlines (a hash and a size per line) are sorted by host and path. They are split into
equal-sized slices that overlap by a few rows, so a host of any size is distributed across tasks.
A page with too few neighbours at a slice boundary continues searching in further slices, up to
the first or last page of its host, so results do not depend on the slice boundaries.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    flatten,
    floor,
    get,
    lower,
    md5,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tallyboard.functions.columns import column_named, unique_column_name
from tallyboard.llm import page_slices
from tallyboard.llm.boilerplate import join_lines_without
from tallyboard.llm.html_lines import extract_page_text
from tallyboard.llm.tasks import decode_strings, apply_bytes_udf
from tallyboard.operators.joins import HotKeys, lookup_join
from tallyboard.session import materialize, write_and_reread

SLICE_PAGES = 512

# Captures the host and path of a URL, ignoring the scheme, user, port, query and fragment.
_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*?)(?::\d*)?(?![^/?#])([^?#]*)"
_PAGE_TEXT_TYPE = pa.struct({"lines": pa.list_(pa.string()), "is_marked": pa.bool_()})
_SEARCH_SCHEMA = (
    "page binary, is_marked boolean, step int, visited long, has_news boolean, next long,"
    " partners array<struct<path: string, content: binary, closeness: int, places: array<int>>>"
)


@dataclass(frozen=True)
class PageDiffConfig:
    """Settings for selecting neighbour pages and removing template lines.

    Each page is compared with the ``reach`` nearest eligible pages on either side in path order,
    at any distance, ranked by longest common path. A page is a duplicate, and gives no information
    about the template, if it contains all of the current page's lines in any order, or
    ``copy_share`` of an article identified by markup. Duplicates, empty pages and pages with the
    current page's path are skipped. Neighbours are deduplicated by path and by content.

    A line is removed if any of the top ``nearest`` neighbours shares it. Within an article
    identified by markup, where lines can also match by chance, all neighbours must share the line
    and there must be at least ``witnesses`` of them.
    """

    reach: int = 3
    nearest: int = 2
    witnesses: int = 3
    copy_share: float = 0.8


def extract_main_text(
    pages: DataFrame,
    config: PageDiffConfig = PageDiffConfig(),
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Replace ``html`` with ``text``: the article's blocks in page order, joined by newlines.

    Null HTML, or HTML with no article, yields empty text. Long pages are not truncated. A page
    whose URL is null or has no host, or that is the only page on its host, has no neighbours and is
    cleaned using markup alone. Pages with the same path are treated as versions of one page and
    are not compared. Rows with the same host and HTML are processed as one page, under their first
    path, and all receive the same text. Empty input yields empty output. Other columns are
    preserved, except that an existing ``text`` column is replaced.
    """
    passthrough_cols = pages.drop(html, "text").columns
    key_col, parsed_col, indices_col = (
        unique_column_name(name, passthrough_cols)
        for name in ("_page", "_parsed", "_places")
    )
    host = lower(regexp_extract(url, _URL_PATTERN, 1))
    page_hash = unhex(md5(concat_ws(" ", host, html)))

    pages_with_host = pages.filter(host != "").select(
        page_hash.alias("page"),
        host.alias("host"),
        regexp_extract(url, _URL_PATTERN, 2).alias("path"),
        _parse_html(pages, html).alias("parsed"),
    )
    outlines = materialize(_build_outlines(pages_with_host).filter(size("hashes") > 0))
    slices = _overlapping_slices(outlines, config.reach)
    template_lines = _find_template_line_indices(
        _find_neighbour_pages(slices, config), config
    )

    # Reparsing is cheaper than persisting every page's text between the two passes.
    parsed_pages = pages.select(
        *map(column_named, passthrough_cols),
        page_hash.alias(key_col),
        _parse_html(pages, html).alias(parsed_col),
    )
    hot_keys = HotKeys(pages.select(page_hash.alias(key_col)), [key_col])
    joined = lookup_join(
        parsed_pages,
        materialize(template_lines.toDF(key_col, indices_col)),
        [key_col],
        "left",
        hot_keys,
    )
    text = join_lines_without(col(parsed_col)["lines"], coalesce(indices_col, array()))
    return joined.withColumn("text", text).select(
        *map(column_named, passthrough_cols), "text"
    )


def _parse_html(pages: DataFrame, html: str) -> Column:
    def parse_batch(sources: pa.BinaryArray) -> pa.Array:
        return pa.array(
            [tuple(extract_page_text(source)) for source in decode_strings(sources)],
            _PAGE_TEXT_TYPE,
        )

    return_type = "struct<lines: array<string>, is_marked: boolean>"
    return apply_bytes_udf(pages.sparkSession, html, parse_batch, return_type)


def _build_outlines(parsed_pages: DataFrame) -> DataFrame:
    outline = struct(
        "host",
        "path",
        "parsed.is_marked",
        transform("parsed.lines", lambda line: xxhash64(line)).alias("hashes"),
        transform("parsed.lines", lambda line: octet_length(line)).alias("sizes"),
    )
    outlines = parsed_pages.select("page", outline.alias("outline"))
    return (
        outlines.groupBy("page")
        .agg(F.min("outline").alias("first"))
        .select("page", "first.*")
    )


def _overlapping_slices(outlines: DataFrame, overlap: int) -> DataFrame:
    """Assign each outline a ``position`` and ``slice``, adding ``overlap`` rows at both slice ends."""
    sort_cols = ["host", "path", "page"]
    partitioned = outlines.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    # Range boundaries are sampled, so materialize to give both reads the same partitioning.
    partitioned = materialize(
        partitioned.withColumns(
            {"range": spark_partition_id(), "id": monotonically_increasing_id()}
        )
    )
    # One row per partition, with the offset that converts its ids to consecutive global row numbers.
    preceding_rows = F.sum("rows").over(Window.orderBy("range")) - col("rows")
    partition_offsets = (
        partitioned.groupBy("range")
        .agg(count("*").alias("rows"), F.min("id").alias("first_id"))
        .select("range", (preceding_rows - col("first_id")).alias("shift"))
    )
    position = col("id") + col("shift")
    primary_slice, first_slice, last_slice = (
        floor((position + offset) / SLICE_PAGES) for offset in (0, -overlap, overlap)
    )
    return (
        partitioned.join(broadcast(partition_offsets), "range")
        .withColumn("slice", explode(sequence(first_slice, last_slice)))
        .withColumns(
            {"position": position, "is_borrowed": col("slice") != primary_slice}
        )
        .drop("range", "id", "shift")
    )


def _find_neighbour_pages(slices: DataFrame, config: PageDiffConfig) -> DataFrame:
    """Return one completed search per page and direction (``step``), with neighbours in ``partners``.

    A pending search has a non-null ``next`` position and scans twice as many slices on each pass.
    """
    initial_searches = slices.groupBy("slice").applyInArrow(
        lambda rows: page_slices.start_searches(rows, config.reach, config.copy_share),
        _SEARCH_SCHEMA,
    )
    searches = latest = write_and_reread(initial_searches)
    skippable_ranges = write_and_reread(_find_skippable_ranges(slices))
    num_slices = 1
    while not (pending := latest.filter(col("next").isNotNull())).isEmpty():
        latest = write_and_reread(
            _expand_searches(pending, slices, skippable_ranges, num_slices, config)
        )
        searches = searches.unionByName(latest)
        num_slices = 2 * num_slices
    return searches.filter(col("next").isNull())


def _find_skippable_ranges(slices: DataFrame) -> DataFrame:
    """For each slice, find the bounds of consecutive slices sharing its single path or common lines.

    Searches skip these ranges to avoid pairwise comparison of many versions or duplicates of a page.
    """
    signatures = slices.groupBy("slice").applyInArrow(
        lambda rows: page_slices.compute_slice_signatures(rows),
        "slice long, kind string, trait binary, first long, last long",
    )
    row_number = F.row_number().over(
        Window.partitionBy("kind", "trait").orderBy("slice")
    )
    run_window = Window.partitionBy("kind", "trait", "run")
    bounds = array(F.min("first").over(run_window), F.max("last").over(run_window))
    return (
        signatures.withColumn("run", col("slice") - row_number)
        .withColumn("ends", bounds)
        .groupBy("slice")
        .agg(collect_list(struct("kind", "ends")).alias("stretches"))
    )


def _expand_searches(
    pending: DataFrame,
    slices: DataFrame,
    skippable_ranges: DataFrame,
    num_slices: int,
    config: PageDiffConfig,
) -> DataFrame:
    """Resume each search on its next ``num_slices`` slices, grouped by ``home`` and target slice.

    Keep the result from the nearest slice with ``has_news`` set, or else the one that advanced furthest.
    """
    primary_rows = slices.filter(~col("is_borrowed")).select(
        "page", "host", "path", "hashes", "sizes", col("slice").alias("home")
    )
    step = col("step")
    next_slice = floor(col("next") / SLICE_PAGES)
    target_slice = explode(sequence(next_slice, next_slice + step * (num_slices - 1)))
    probes = write_and_reread(pending.join(primary_rows, "page")).withColumn(
        "slice", target_slice
    )
    slice_pairs = probes.select("home", "slice").distinct().toDF("home", "slice")
    candidates = lookup_join(slice_pairs, skippable_ranges, ["slice"], "left").join(
        slices, "slice"
    )
    results = (
        probes.groupBy("home", "slice")
        .cogroup(candidates.groupBy("home", "slice"))
        .applyInArrow(
            lambda searches, rows: page_slices.resume_searches(
                searches, rows, config.reach, config.copy_share
            ),
            _SEARCH_SCHEMA,
        )
    )
    distance = step * when(col("has_news"), col("visited")).otherwise(-col("next"))
    best_result = min_by(struct(*results.columns), struct(~col("has_news"), distance))
    return (
        results.groupBy("page", "step")
        .agg(best_result.alias("outcome"))
        .select("outcome.*")
    )


def _find_template_line_indices(
    searches: DataFrame, config: PageDiffConfig
) -> DataFrame:
    """Return ``page, places``, where ``places`` holds the indices of the lines to remove."""

    def add_sort_key(neighbour: Column, rank: Column) -> Column:
        return struct(-neighbour["closeness"], rank, "step", neighbour.alias("partner"))

    def get_alignment(neighbour: Column) -> Column:
        return struct(*(neighbour[name].alias(name) for name in ("content", "places")))

    neighbours = flatten(collect_list(transform("partners", add_sort_key)))
    # The same content may be found in both directions, so deduplicate to count it only once.
    alignments = array_distinct(
        transform(sort_array(neighbours)["partner"], get_alignment)
    )
    pages = searches.groupBy("page", "is_marked").agg(
        alignments["places"].alias("shared")
    )
    shared_with_nearest = array_distinct(flatten(F.slice("shared", 1, config.nearest)))
    shared_with_all = aggregate(
        "shared", get("shared", 0), lambda acc, x: array_intersect(acc, x)
    )
    has_enough_neighbours = size("shared") >= config.witnesses
    line_indices = when(~col("is_marked"), shared_with_nearest).when(
        has_enough_neighbours, shared_with_all
    )
    return pages.select("page", sort_array(line_indices).alias("places")).filter(
        size("places") > 0
    )
