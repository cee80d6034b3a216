"""Apply the CDC feed of inserts, corrections and cancellations to the fact table.

Each change is a full row image. Only the latest change per line is applied, so the feed may
contain duplicates and arrive out of order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from tallyboard.functions.money import AMOUNT_COLUMNS
from tallyboard.operators.frames import (
    cast_decimals_to_double,
    union_by_name,
    drop_null_keys,
)
from tallyboard.operators.joins import HotKeys, flag_possible_members, lookup_join
from tallyboard.operators.periods import order_month
from tallyboard.operators.ranking import latest_per_key
from tallyboard.operators.totals import compare_totals
from tallyboard.session import materialize, scratch_folder
from tallyboard.sources.incremental import MonthTable
from tallyboard.sources.schemas import SALES
from tallyboard.sources.tables import read_order_lines, read_table

CHANGE_ORDER = ("changed_at", "change_id")

# The latest state of a line. A cancelled line is kept as a tombstone so that a late-arriving
# older change cannot restore it.
LINE_STATE_SCHEMA = {
    "line_id": "bigint",
    "change_id": "bigint",
    "changed_at": "timestamp_ntz",
    "is_deleted": "boolean",
    **SALES,
}


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the state of each line after its latest change."""
    is_deleted = col("change_type") == "D"
    return latest_per_key(changes, ["line_id"], CHANGE_ORDER).select(
        "line_id",
        "change_id",
        "changed_at",
        is_deleted.alias("is_deleted"),
        *[when(~is_deleted, col(name)).alias(name) for name in SALES],
    )


class FactStore:
    """A stored copy of the fact table into which changes can be merged."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = MonthTable(spark, root, {**LINE_STATE_SCHEMA, "month": "date"})

    def initialize(self, lines: DataFrame) -> None:
        """Write the initial load of uncorrected lines, unless already initialized."""
        initial_state = {
            **dict.fromkeys(CHANGE_ORDER, lit(None)),
            "is_deleted": lit(False),
        }
        self.table.append(
            lines.withColumns(initial_state).select("*", order_month()), batch=0
        )

    def merge(self, changes: DataFrame) -> None:
        """Upsert the latest state of each changed line, replacing all of its existing rows.

        Only month partitions that lose or gain a row are rewritten, in one atomic commit. A
        Bloom filter selects the rows that may be affected; all other rows are copied without
        a shuffle.
        """
        stored = self.table.read()
        upserts = materialize(
            _filter_unapplied_changes(get_latest_changes(changes), stored)
        )
        keys = ["line_id"]
        changed_ids = upserts.select("line_id")

        def flag_candidates(df: DataFrame) -> DataFrame:
            return flag_possible_members(df, changed_ids, "line_id", "is_suspect")

        candidates = materialize(
            flag_candidates(stored.select("line_id", "month")).filter("is_suspect")
        )
        hot_keys = HotKeys(candidates, keys)
        outdated = lookup_join(candidates, changed_ids, keys, "left_semi", hot_keys)
        if months := self.table.months_in(union_by_name([outdated, upserts])):
            flagged = flag_candidates(self.table.read_months(months))
            false_positives = lookup_join(
                flagged.filter("is_suspect"), changed_ids, keys, "left_anti", hot_keys
            )
            rebalanced = union_by_name([false_positives, upserts]).hint(
                "rebalance", "month"
            )
            merged = union_by_name([flagged.filter("not is_suspect"), rebalanced])
            self.table.replace_months(months, merged, is_arranged=True)

    def read(self) -> DataFrame:
        """Return the current lines; ``change_id`` is null for lines that were never changed."""
        return (
            self.table.read()
            .filter(~col("is_deleted"))
            .select("line_id", *SALES, "change_id")
        )


def change_revenue_impact(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the rows and revenue the changes would remove and add per month and product line."""
    latest_changes = materialize(get_latest_changes(changes))
    amounts = lines.select("line_id", "order_date", "product_line", *AMOUNT_COLUMNS)
    removed = lookup_join(
        amounts, latest_changes.select("line_id"), ["line_id"], "left_semi"
    )
    added = latest_changes.filter(~col("is_deleted"))
    totals = compare_totals(
        [order_month(), "product_line"], removed=removed, added=added
    )
    return totals.withColumn(
        "net_change", col("revenue_added") - col("revenue_removed")
    )


def _filter_unapplied_changes(
    latest_changes: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return the changes newer than their line's stored version, with their order month."""
    version = struct(*CHANGE_ORDER)
    applied = drop_null_keys(stored, "change_id").select(
        "line_id", version.alias("applied")
    )
    is_newer = col("applied").isNull() | (version > col("applied"))
    unapplied = latest_changes.join(applied, "line_id", "left").filter(is_newer)
    return unapplied.select(*LINE_STATE_SCHEMA, order_month())


def fact_change_merge_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the pending changes into a stored copy of the fact table and return the result."""
    store = FactStore(spark, scratch_folder(spark, "facts"))
    store.initialize(read_order_lines(spark, data_dir))
    store.merge(read_table(spark, data_dir, "order_changes"))
    return cast_decimals_to_double(store.read())


def change_revenue_impact_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the impact of the pending changes on each product line's monthly revenue."""
    changes = read_table(spark, data_dir, "order_changes")
    return cast_decimals_to_double(
        change_revenue_impact(read_order_lines(spark, data_dir), changes)
    )
