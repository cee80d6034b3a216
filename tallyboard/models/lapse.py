"""Churn model predicting which active accounts will place no orders in the next three months."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    last_day,
    lit,
    log,
    log1p,
    when,
)

from tallyboard.operators.frames import cast_decimals_to_double, drop_null_keys
from tallyboard.operators.periods import Anchor, Span, filter_span, summarize_months
from tallyboard.operators.totals import revenue_where
from tallyboard.session import materialize
from tallyboard.sources.tables import read_order_lines, read_table

SEGMENTS = ("reseller", "retail", "trade", "public")

_INACTIVITY_MONTHS = 3
_LOOKBACK_MONTHS = 12


def account_lapse_scores(
    order_lines: DataFrame,
    accounts: DataFrame,
    as_of: int = 4,
    train_offsets: Sequence[int] = (3, 12),
) -> DataFrame:
    """Predict each account's lapse probability at the end of the month ``as_of`` months back.

    A logistic regression is trained on cutoffs ``train_offsets`` months earlier, whose labels were
    known by then. The default holds out three complete months for evaluating the scores against
    ``lapsed``; with ``as_of=1`` the scores are forward-looking and ``lapsed`` is not yet final.
    """
    if min(train_offsets) < _INACTIVITY_MONTHS:
        raise ValueError(
            f"An answer is known only {_INACTIVITY_MONTHS} months after its question"
        )
    anchor = Anchor.of(order_lines)
    cutoffs = sorted({as_of + offset for offset in (0, *train_offsets)})
    profiles = accounts.select("account_id", "segment", "opened_on")
    histories = _build_account_histories(order_lines, cutoffs, anchor).join(
        profiles, "account_id", "left"
    )
    output_cols = ("account_id", "past_revenue", "lapsed")
    examples = materialize(
        histories.select(
            *output_cols, "cutoff", _build_features(anchor).alias("features")
        )
    )
    examples = examples.withColumns(
        {"features": array_to_vector("features"), "label": col("lapsed").cast("double")}
    )
    is_scoring_cutoff = col("cutoff") == as_of
    scored = _fit_and_score(
        examples.filter(~is_scoring_cutoff), examples.filter(is_scoring_cutoff)
    )
    return scored.select(*output_cols, F.round("score", 6).alias("score"))


def _build_account_histories(
    order_lines: DataFrame, cutoffs: Sequence[int], anchor: Anchor
) -> DataFrame:
    """Aggregate activity and the lapse label per cutoff and account active in the prior year."""
    span = Span(min(cutoffs) - _INACTIVITY_MONTHS, max(cutoffs) + _LOOKBACK_MONTHS - 1)
    lines_in_span = filter_span(drop_null_keys(order_lines, "account_id"), span, anchor)
    age = col("age")
    monthly = (
        summarize_months(lines_in_span, "account_id")
        .withColumn("cutoff", explode(lit(list(cutoffs))))
        .withColumn("age", anchor.months_back("month") - col("cutoff"))
        .filter(age.between(-_INACTIVITY_MONTHS, _LOOKBACK_MONTHS - 1))
    )
    in_lookback = age >= 0
    histories = monthly.groupBy("account_id", "cutoff").agg(
        bool_and(in_lookback).alias("lapsed"),
        revenue_where(in_lookback).alias("past_revenue"),
        count_if(in_lookback).alias("active_months"),
        count_if(age.between(0, 2)).alias("active_last_quarter"),
        F.sum(when(in_lookback, col("row_count"))).alias("lines"),
        F.max(when(in_lookback, col("last_order_date"))).alias("last_order_date"),
    )
    return histories.filter(col("active_months") > 0)


def _build_features(anchor: Anchor) -> Column:
    cutoff_date = last_day(anchor.month(col("cutoff")))
    recency_months = datediff(cutoff_date, "last_order_date") / 30
    tenure_months = greatest(datediff(cutoff_date, "opened_on") / 30, lit(0))
    features = [
        log1p(recency_months),
        # Inactivity is a stronger signal for an account that used to order every month.
        log1p(recency_months * col("active_months") / _LOOKBACK_MONTHS),
        col("active_months"),
        col("active_last_quarter"),
        log("lines"),
        log1p(greatest("past_revenue", lit(0))),
        log1p(tenure_months),
        *[col("segment").eqNullSafe(segment) for segment in SEGMENTS],
    ]
    return array(*[feature.cast("double") for feature in features])


def _fit_and_score(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    num_examples, num_lapsed = train_df.agg(count("*"), count_if("lapsed")).first()
    if num_lapsed in (0, num_examples):
        # With only one class there is nothing to fit, so use the Laplace-smoothed base rate.
        return scoring_df.withColumn(
            "score", lit((num_lapsed + 1) / (num_examples + 2))
        )
    model = LogisticRegression(
        regParam=1 / num_examples + 0.001, maxIter=50, tol=1e-5
    ).fit(train_df)
    return model.transform(scoring_df).withColumn(
        "score", vector_to_array("probability")[1]
    )


def account_lapse_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active account's lapse score, observed outcome and revenue at risk."""
    accounts = read_table(spark, data_dir, "buyer_accounts")
    return cast_decimals_to_double(
        account_lapse_scores(read_order_lines(spark, data_dir), accounts)
    )
