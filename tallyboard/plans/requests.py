"""Batch processing of a queue of report requests.

A request's *scope* is an account, a territory, both or neither. Requests with the same scope,
report month and lag are deduplicated into one *spec* (keyed by ``ask_id``), which is computed
once. Facts are pre-aggregated by scope and month before the join with the specs, so the work per
spec is bounded by the catalogue size and the number of months, not by the number of order lines.
To limit skew, the specs of a hot scope, such as the whole company, are salted into *parts* of
bounded size, and the aggregates are replicated to each part.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    isnull,
    lead,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyboard.functions.dates import parse_month_label
from tallyboard.operators.frames import (
    fill_zero,
    cast_decimals_to_double,
    union_by_name,
    drop_null_keys,
)
from tallyboard.operators.joins import attach_slot, flag_possible_members, lookup_join
from tallyboard.operators.periods import (
    HALF_YEAR,
    RANKING_LAG,
    TRAILING,
    Anchor,
    Span,
    monthly_revenue,
)
from tallyboard.operators.ranking import Leaderboard, top_k
from tallyboard.operators.totals import revenue_by
from tallyboard.plans.figures import (
    MIX_PRODUCTS,
    TOP_PRODUCTS,
    TOP_REGIONS,
    combine_figures,
    with_regions,
)
from tallyboard.plans.pack import pack_datasets, stack_datasets
from tallyboard.session import cached, materialize, with_settings, write_and_reread
from tallyboard.sources.tables import read_order_lines, read_table

SPECS_PER_PART = 64

_PART_KEYS = ["scope_id", "part"]
_SPEC_KEYS = [*_PART_KEYS, "ask_id"]
_PRODUCT_KEYS = [*_PART_KEYS, "product_line"]
_MONTH_COLUMNS = ["month", "months_back"]
_REGION_KINDS = ["region", "country_region"]

# Avoid reshuffling rows already partitioned by a subset of the join keys. Run union branches in
# separate tasks, so that no single task holds the sort buffers of every branch.
_COPARTITIONED_JOIN_SETTINGS = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.unionOutputPartitioning": "false",
}


class RequestQueue(NamedTuple):
    """Validated requests and the deduplicated specs of the valid ones."""

    requests: DataFrame
    """``request_id, is_valid, anchor_month, top_k, ask_id``"""
    asks: DataFrame
    """``ask_id, scope_id, part, age, lag_months, top_k``; ``age`` is months before the anchor."""
    scopes: DataFrame
    """``scope, scope_id, parts``"""


def build_request_queue(requests: DataFrame, anchor: Anchor) -> RequestQueue:
    """Apply defaults, flag invalid requests and deduplicate the valid ones into specs."""
    with_defaults = requests.fillna({"top_k": TOP_PRODUCTS, "lag_months": RANKING_LAG})
    use_latest = col("report_month").isNull()
    parsed_month = parse_month_label("report_month")
    is_valid = (
        (col("top_k") >= 1)
        & (col("lag_months") >= 0)
        & (use_latest | parsed_month.isNotNull())
    )
    month = when(use_latest, anchor.month()).otherwise(parsed_month)
    validated = with_defaults.withColumns(
        {"is_valid": is_valid, "anchor_month": when(is_valid, month)}
    )

    # Struct equality is null-safe per field. A null field here means "all".
    scope = struct("account_id", "territory").alias("scope")
    spec = struct(scope, anchor.months_back("anchor_month").alias("age"), "lag_months")
    keyed = validated.withColumn("ask", when(col("is_valid"), spec))
    keyed = keyed.select("request_id", "is_valid", "anchor_month", "top_k", "ask")
    distinct_specs = materialize(
        keyed.filter("is_valid")
        .groupBy("ask")
        .agg(F.min("request_id").alias("ask_id"), F.max("top_k").alias("top_k"))
        .select("*", "ask.*")
    )
    num_parts = ceil(count("*") / SPECS_PER_PART).alias("parts")
    scopes = materialize(
        distinct_specs.groupBy("scope").agg(
            F.min("ask_id").alias("scope_id"), num_parts
        )
    )
    salt = pmod(xxhash64("ask_id"), "parts")
    specs = lookup_join(distinct_specs, scopes, ["scope"]).withColumn("part", salt)
    with_spec_ids = lookup_join(
        keyed, distinct_specs.select("ask", "ask_id"), ["ask"], "left"
    ).drop("ask")
    return RequestQueue(
        with_spec_ids, specs.select(*_SPEC_KEYS, "age", "lag_months", "top_k"), scopes
    )


def product_totals(queue: RequestQueue, lines: DataFrame, anchor: Anchor) -> DataFrame:
    """Return the historical revenue (``sale``) for each spec and product line (``name``)."""
    sums = _monthly_sums(drop_null_keys(lines, "product_line"), queue.scopes, anchor)
    monthly = _product_months(sums, queue.scopes)
    return fill_zero(
        monthly.join(queue.asks, _PART_KEYS).filter(_covers_history_end()), ["sale"]
    )


def requested_top_products(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each request's top product lines, or one null-slot row if it is empty or invalid."""
    anchor = Anchor.of(lines)
    queue = build_request_queue(requests, anchor)
    # Rank each spec within its existing partition, so rows outside the top k are never shuffled.
    ranked = top_k(
        product_totals(queue, lines, anchor), "name", col("top_k"), _SPEC_KEYS
    )
    top_products = materialize(
        ranked.selectExpr("ask_id", "slot", "name as product_line", "sale")
    )

    slot = col("slot")
    results = lookup_join(queue.requests, top_products, ["ask_id"], "left")
    return results.filter(slot.isNull() | (slot <= col("top_k"))).select(
        "request_id",
        _request_status(slot.isNotNull()),
        "anchor_month",
        slot,
        "product_line",
        "sale",
    )


def build_requested_packs(
    requests: DataFrame, lines: DataFrame, anchor: Anchor
) -> DataFrame:
    """Return each request's ten stacked datasets, or one null-dataset row if it has none."""
    group_keys = ["ask_id"]
    # Packs use fixed-length rankings, so override top_k to keep it from invalidating a request.
    queue = build_request_queue(requests.withColumn("top_k", lit(TOP_PRODUCTS)), anchor)
    # Repartition by spec so that the ten datasets can be pivoted without another shuffle.
    figures = with_settings(
        _figures_per_spec(queue, lines, anchor), _COPARTITIONED_JOIN_SETTINGS
    ).repartition(*group_keys)
    with cached(figures):
        packs = materialize(
            stack_datasets(pack_datasets(figures, by=group_keys), group_keys)
        )
    results = lookup_join(queue.requests, packs, group_keys, "left")
    status = _request_status(col("dataset").isNotNull())
    return results.select(
        "request_id", status, "anchor_month", *packs.drop(*group_keys).columns
    )


def _request_status(has_result: Column) -> Column:
    status = when(~col("is_valid"), "invalid").when(has_result, "ok").otherwise("empty")
    return status.alias("status")


def _figures_per_spec(
    queue: RequestQueue, lines: DataFrame, anchor: Anchor
) -> DataFrame:
    """Compute the report pack figures for every spec, keyed by ``ask_id``."""
    sums = _monthly_sums(with_regions(lines), queue.scopes, anchor, *_REGION_KINDS)
    # Unlike a checkpoint, a cache keeps partitioning and sort order, so joins do not reshuffle it.
    with cached(
        with_settings(_product_months(sums, queue.scopes), _COPARTITIONED_JOIN_SETTINGS)
    ) as monthly:
        products, current = _product_leaderboards(monthly, queue.asks)
        leaders = products.slots.filter(col("slot") == 1)
        leaders = leaders.withColumnRenamed("name", "product_line").drop(
            "board", "slot", "sale"
        )
        with cached(_region_months(sums, queue.scopes, leaders)) as region_totals:
            regions, countries = _region_leaderboards(region_totals, leaders)
            return materialize(
                combine_figures(products, current, regions, countries, ["ask_id"])
            )


def _product_leaderboards(
    monthly: DataFrame, specs: DataFrame
) -> tuple[Leaderboard, Leaderboard]:
    """Rank each spec's product lines by historical and report-month revenue, using one join."""
    is_current = col("months_back") == col("age")
    boards = array(when(_covers_history_end(), "history"), when(is_current, "current"))
    sale = when(col("board") == "current", col("revenue")).otherwise(col("sale"))
    candidates = monthly.join(specs, _PART_KEYS).filter(
        _covers_history_end() | is_current
    )
    candidates = candidates.withColumn("board", explode(boards)).withColumn(
        "sale", sale
    )
    slots = _assign_slots(drop_null_keys(candidates, "board"), MIX_PRODUCTS, _PART_KEYS)
    products = _build_leaderboard(
        slots.filter("board = 'history'"), monthly, TRAILING, _PART_KEYS
    )
    current_slots = slots.filter(f"board = 'current' and slot <= {TOP_PRODUCTS}")
    return products, _build_leaderboard(current_slots, monthly, HALF_YEAR, _PART_KEYS)


def _region_leaderboards(
    region_totals: DataFrame, leaders: DataFrame
) -> tuple[Leaderboard, DataFrame]:
    """Return the region leaderboard and country slots for each spec's top product line."""
    candidates = region_totals.join(leaders, _PRODUCT_KEYS).filter(
        _covers_history_end()
    )
    slots = _assign_slots(candidates, TOP_REGIONS, _PRODUCT_KEYS)
    is_region = col("board") == "region"
    regions = _build_leaderboard(
        slots.filter(is_region),
        region_totals.filter(is_region),
        TRAILING,
        _PRODUCT_KEYS,
    )
    return regions, slots.filter(~is_region)


def _product_months(sums: DataFrame, scopes: DataFrame) -> DataFrame:
    """Compute running totals per product line, partitioned by scope and part."""
    scoped = _revenue_in_scopes(sums.drop(*_REGION_KINDS), scopes)
    return _running_totals(_replicate_to_parts(scoped), "product_line", _PART_KEYS)


def _region_months(sums: DataFrame, scopes: DataFrame, leaders: DataFrame) -> DataFrame:
    """Compute running totals for both region kinds, limited to each part's top product lines."""
    leader_scopes = lookup_join(
        leaders.select(*_PRODUCT_KEYS).distinct(), scopes, ["scope_id"]
    )
    leader_revenue = _revenue_in_scopes(
        sums, materialize(leader_scopes.drop("parts")), ["product_line"]
    )
    leader_revenue = leader_revenue.repartition(*_PRODUCT_KEYS)
    region_map = create_map(
        *[expr for kind in _REGION_KINDS for expr in (lit(kind), col(kind))]
    )
    unpivoted = leader_revenue.select("*", explode(region_map).alias("board", "place"))
    return _running_totals(unpivoted, "place", [*_PRODUCT_KEYS, "board"])


def _monthly_sums(
    lines: DataFrame, scopes: DataFrame, anchor: Anchor, *keys: str
) -> DataFrame:
    """Aggregate revenue by account, territory, month, product line and ``keys``.

    One scan of the facts serves all scopes: unrequested accounts are collapsed into one group.
    """
    flagged = flag_possible_members(
        lines, scopes.select("scope.*"), "account_id", "is_asked"
    )
    account = when(col("is_asked"), col("account_id")).alias("account_id")
    sums = monthly_revenue(
        flagged, account, "territory", "product_line", *keys, anchor=anchor
    )
    return write_and_reread(sums)


def _revenue_in_scopes(
    sums: DataFrame, scopes: DataFrame, join_keys: Sequence[str] = ()
) -> DataFrame:
    """Join ``sums`` to each row of ``scopes`` that covers them and matches on ``join_keys``.

    Revenue is aggregated across accounts before it is joined to scopes without an account, so
    account-level rows are replicated only for the scopes that filter on that account.
    """
    scope_filters = scopes.withColumns(
        {"account_id": col("scope.account_id"), "area": struct("scope.territory")}
    ).drop("scope")
    per_account = lookup_join(
        drop_null_keys(sums, "account_id"),
        drop_null_keys(scope_filters, "account_id"),
        ["account_id", *join_keys],
    ).filter("area.territory is null or area.territory = territory")

    group_keys = sums.drop("account_id", "territory", "revenue").columns
    areas = array(struct("territory"), struct(lit(None).alias("territory")))
    by_territory = revenue_by(sums, "territory", *group_keys)
    by_territory = by_territory.withColumn("area", explode(array_distinct(areas)))
    all_accounts = lookup_join(
        revenue_by(by_territory, "area", *group_keys),
        scope_filters.filter(isnull("account_id")),
        ["area", *join_keys],
    )
    return union_by_name([per_account, all_accounts]).drop(
        "account_id", "territory", "area"
    )


def _running_totals(
    scoped: DataFrame, key: str, partition_keys: Sequence[str]
) -> DataFrame:
    """Compute monthly ``revenue`` and its running total, ``sale``, for each name.

    ``until`` is the ``months_back`` of the next row, which supersedes the running total.
    """
    window = Window.partitionBy(*partition_keys, "name").orderBy(desc("months_back"))
    cumulative = window.rowsBetween(Window.unboundedPreceding, 0)
    return revenue_by(
        scoped, *partition_keys, col(key).alias("name"), *_MONTH_COLUMNS
    ).withColumns(
        {
            "sale": F.sum("revenue").over(cumulative),
            "until": lead("months_back").over(window),
        }
    )


def _replicate_to_parts(monthly: DataFrame) -> DataFrame:
    salts = sequence(lit(0).cast("long"), col("parts") - 1)
    return (
        monthly.withColumn("part", explode(salts))
        .drop("parts")
        .repartition(*_PART_KEYS)
    )


def _covers_history_end() -> Column:
    """Return whether a running total is the one in effect at the end of a spec's history."""
    history_end = col("age") + col("lag_months").cast("long")
    is_superseded = coalesce(col("until") >= history_end, lit(False))
    return (col("months_back") >= history_end) & ~is_superseded


def _assign_slots(
    candidates: DataFrame, k: int, partition_keys: Sequence[str]
) -> DataFrame:
    """Return the top ``k`` names for each spec and ``board``."""
    projected = candidates.select(
        *partition_keys, "ask_id", "board", "age", "lag_months", "name", "sale"
    )
    return materialize(
        top_k(projected, "name", k, [*partition_keys, "ask_id", "board"])
    )


def _build_leaderboard(
    slots: DataFrame, monthly: DataFrame, span: Span, join_keys: Sequence[str]
) -> Leaderboard:
    """Pair the slots with their monthly revenue in ``span``, relative to each report month."""
    months = attach_slot(
        monthly.select(*join_keys, "name", *_MONTH_COLUMNS, "revenue"),
        slots,
        "name",
        join_keys,
    )
    months = months.withColumn("months_back", col("months_back") - col("age"))
    return Leaderboard(slots, months.filter(span.holds()))


def requested_top_products_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all queued top-product requests."""
    requests = read_table(spark, data_dir, "report_requests")
    return cast_decimals_to_double(
        requested_top_products(requests, read_order_lines(spark, data_dir))
    )
