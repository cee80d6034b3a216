"""Select the top revenue anomalies of the last complete month for the report summary.

Revenue is aggregated into *cells* by product line, region and account. A cell's expected revenue
is its average over the previous twelve months, adjusted for its product line's seasonality and
for an earlier launch or discontinuation. Expected revenue and variance are both additive over
cells, so every *subject* (a rollup of cells, see ``SUBJECTS``) is scored on the same scale: its
*score* is its absolute residual in dollars minus its noise threshold.

Findings are selected greedily, and each one's cells are excluded from later residuals. A single
large order is therefore reported once for its account, and not again for its product line and
region.
"""

from collections.abc import Mapping
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    format_string,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    sqrt,
    when,
)

from tallyboard.functions.dates import month_label
from tallyboard.functions.labels import currency_label
from tallyboard.functions.money import or_zero
from tallyboard.functions.regions import region_by_territory
from tallyboard.operators.frames import (
    cast_decimals_to_double,
    union_by_name,
    drop_null_keys,
)
from tallyboard.operators.joins import HotKeys, lookup_join
from tallyboard.operators.periods import (
    COMPLETE_YEAR,
    CURRENT,
    Anchor,
    Span,
    monthly_revenue,
)
from tallyboard.operators.ranking import top_k
from tallyboard.operators.totals import revenue_where
from tallyboard.session import materialize
from tallyboard.sources.tables import read_order_lines, read_table

CELL_KEYS = ("product_line", "region", "account_id")
SUBJECTS = {
    "product": ("product_line",),
    "region": ("region",),
    "product_in_region": ("product_line", "region"),
    "account": ("account_id",),
}

_RESIDUAL_COLUMNS = ("unexplained", "variance")
_TOTAL_COLUMNS = ("revenue", "expected", *_RESIDUAL_COLUMNS)

# Weight, in years, of the prior that a product line has no seasonality.
_NO_SEASON = 0.25
# A product line with no sales for this many months is treated as discontinued.
_RETIRED_AFTER = 3
# Noise floor as a fraction of expected revenue, regardless of how many cells are aggregated.
_RELATIVE_NOISE = 0.05


def report_highlights(
    order_lines: DataFrame, accounts: DataFrame, k: int = 5, z_threshold: float = 2.0
) -> DataFrame:
    """Return up to ``k`` findings, most significant first, each with a summary sentence.

    ``revenue`` and ``expected`` are totals for the whole subject. ``unexplained`` is the residual
    not covered by earlier findings. It must exceed ``z_threshold`` standard deviations, so fewer
    than ``k`` findings may be returned.
    """
    spark = order_lines.sparkSession
    anchor = Anchor.of(order_lines).last_complete_month()
    cells = materialize(_build_cells(order_lines, anchor))

    subjects = _aggregate_subjects(cells)
    findings = []
    for slot in range(1, k + 1):
        subjects = materialize(subjects)
        top_subject = _find_top_subject(subjects, z_threshold).withColumn(
            "slot", lit(slot).cast("long")
        )
        findings.append(top_subject.toArrow())
        if not findings[-1]:
            break
        is_explained = _matches_finding(findings[-1].to_pylist()[0])
        subjects = _subtract_explained_cells(
            subjects, _aggregate_subjects(cells.filter(is_explained))
        )
        cells = cells.filter(~is_explained)
    findings_df = spark.createDataFrame(
        pa.concat_tables(findings, promote_options="default")
    )
    return _describe_findings(findings_df, accounts, anchor).orderBy("slot")


def _build_cells(order_lines: DataFrame, anchor: Anchor) -> DataFrame:
    """Compute each cell's ``revenue``, ``expected`` and ``variance`` for the anchor month."""
    with_region = order_lines.withColumn("region", region_by_territory())
    monthly = monthly_revenue(
        with_region, *CELL_KEYS, span=Span(0, COMPLETE_YEAR.oldest), anchor=anchor
    )
    past_revenue = when(COMPLETE_YEAR.holds(), col("revenue").cast("double"))
    num_months = len(COMPLETE_YEAR.offsets)
    cells = monthly.groupBy(*CELL_KEYS).agg(
        revenue_where(CURRENT.holds()).alias("revenue"),
        (or_zero(F.sum(past_revenue)) / num_months).alias("mean"),
        (or_zero(F.sum(past_revenue * past_revenue)) / num_months).alias("mean_square"),
    )
    factors = materialize(_product_factors(order_lines, anchor))
    factor = coalesce("factor", lit(1.0))
    mean = col("mean")
    hot_keys = HotKeys(order_lines, ["product_line"])
    return lookup_join(cells, factors, ["product_line"], "left", hot_keys).select(
        *CELL_KEYS,
        "revenue",
        (mean * factor).alias("expected"),
        (col("revenue") - mean * factor).alias("unexplained"),
        (greatest(col("mean_square") - mean * mean, lit(0.0)) * factor).alias(
            "variance"
        ),
    )


def _product_factors(order_lines: DataFrame, anchor: Anchor) -> DataFrame:
    """Compute the factor that scales each product line's twelve-month average to expected revenue.

    Seasonality is estimated from the ratio of the same calendar month to its trailing
    twelve-month average in each prior year.
    """
    monthly = monthly_revenue(order_lines, "product_line", span=Span(1), anchor=anchor)
    months_back = col("months_back")
    revenue = col("revenue").cast("double")
    year = col("year")
    yearly = monthly.groupBy(
        "product_line", floor((months_back - 1) / 12).alias("year")
    ).agg(
        F.sum("revenue").cast("double").alias("total"),
        count_if(revenue > 0).alias("months_sold"),
        F.max(when((months_back % 12 == 0) & (revenue > 0), revenue)).alias(
            "opening_month"
        ),
        F.min(months_back).alias("last_sold"),
        F.max(months_back).alias("first_sold"),
    )
    newest_first = Window.partitionBy("product_line").orderBy("year")
    is_consecutive = lag(year).over(newest_first) == year - 1
    next_month_revenue = or_zero(
        when(is_consecutive, lag("opening_month").over(newest_first))
    )
    # Skip years without sales in all twelve months, as they would distort the seasonal index.
    seasonal_ratio = when(
        (year > 0) & (col("months_sold") == 12), 12 * next_month_revenue / col("total")
    )
    product_stats = (
        yearly.withColumn("ratio", seasonal_ratio)
        .groupBy("product_line")
        .agg(
            (or_zero(F.sum("ratio")) + _NO_SEASON).alias("ratios"),
            (count("ratio") + _NO_SEASON).alias("years"),
            F.min("last_sold").alias("last_sold"),
            F.max("first_sold").alias("first_sold"),
        )
    )
    seasonal_index = col("ratios") / col("years")
    months_available = least("first_sold", lit(12))
    factor = when(
        col("last_sold") <= _RETIRED_AFTER, seasonal_index * 12 / months_available
    )
    return product_stats.select("product_line", or_zero(factor).alias("factor"))


def _aggregate_subjects(cells: DataFrame) -> DataFrame:
    """Roll cells up to totals per subject, skipping subjects with a null key."""
    subject_kinds = [
        when(reduce(and_, map(isnotnull, columns)), kind)
        for kind, columns in SUBJECTS.items()
    ]
    exploded = cells.withColumn("kind", explode(array(*subject_kinds)))

    def mask_unused_key(column: str) -> Column:
        kinds = [kind for kind, columns in SUBJECTS.items() if column in columns]
        return when(col("kind").isin(kinds), col(column)).alias(column)

    return (
        drop_null_keys(exploded, "kind")
        .groupBy("kind", *map(mask_unused_key, CELL_KEYS))
        .agg(*[F.sum(name).alias(name) for name in _TOTAL_COLUMNS])
    )


def _subtract_explained_cells(subjects: DataFrame, explained: DataFrame) -> DataFrame:
    """Subtract the explained cells' residual and variance from each subject."""
    negated = explained.select(
        "kind", *CELL_KEYS, *[(-col(name)).alias(name) for name in _RESIDUAL_COLUMNS]
    )
    totals = [F.sum(name).alias(name) for name in _TOTAL_COLUMNS]
    return union_by_name([subjects, negated]).groupBy("kind", *CELL_KEYS).agg(*totals)


def _find_top_subject(subjects: DataFrame, z_threshold: float) -> DataFrame:
    """Return the top-scoring subject, if any, whose residual exceeds its noise threshold.

    The residual must have the same sign as the subject's total deviation from expected revenue.
    """
    stddev = sqrt(
        greatest("variance", lit(0.0)) + (col("expected") * _RELATIVE_NOISE) ** 2
    )
    scored = subjects.withColumn(
        "score", F.round(F.abs("unexplained") - stddev * z_threshold)
    )
    has_same_sign = (col("revenue") - col("expected")) * col("unexplained") > 0
    return top_k(
        scored.filter((col("score") > 0) & has_same_sign), CELL_KEYS, 1, value="score"
    )


def _matches_finding(finding: Mapping[str, object]) -> Column:
    columns = SUBJECTS[finding["kind"]]
    return reduce(and_, (col(name).eqNullSafe(finding[name]) for name in columns))


def _describe_findings(
    findings: DataFrame, accounts: DataFrame, anchor: Anchor
) -> DataFrame:
    account_names = accounts.select("account_id", "account_name")
    account_names = account_names.join(broadcast(findings), "account_id", "left_semi")
    account_label = concat_ws(
        " ", "account_name", format_string("(account %s)", "account_id")
    )
    subject_label = when(col("kind") == "account", account_label).otherwise(
        concat_ws(" in ", "product_line", "region")
    )
    difference = col("revenue") - col("expected")
    comparison = format_string(
        "%s %s than expected for the season",
        currency_label(F.abs(difference)),
        when(difference > 0, "more").otherwise("less"),
    )
    sentence = format_string(
        "%s: %s in %s, %s.",
        subject_label,
        currency_label("revenue"),
        month_label(anchor.month()),
        when(col("expected") == 0, "where no sales were expected").otherwise(
            comparison
        ),
    )
    return findings.join(broadcast(account_names), "account_id", "left").select(
        "slot",
        anchor.month().alias("month"),
        "kind",
        *CELL_KEYS,
        "account_name",
        when(difference > 0, "up").otherwise("down").alias("direction"),
        *[
            F.round(name, 2).alias(name)
            for name in ("revenue", "expected", "unexplained", "score")
        ],
        sentence.alias("sentence"),
    )


def report_highlights_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five revenue anomalies across products, regions and accounts."""
    accounts = read_table(spark, data_dir, "buyer_accounts")
    return cast_decimals_to_double(
        report_highlights(read_order_lines(spark, data_dir), accounts)
    )
