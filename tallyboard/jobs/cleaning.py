"""Clean the fact table before a refresh: validate, deduplicate and impute product lines."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnull,
    lit,
    struct,
    to_date,
    when,
)

from tallyboard.functions.money import line_revenue, or_zero
from tallyboard.functions.regions import region_by_territory
from tallyboard.functions.text import is_blank
from tallyboard.operators.frames import cast_decimals_to_double, drop_null_keys
from tallyboard.operators.joins import lookup_join
from tallyboard.operators.periods import order_month
from tallyboard.operators.ranking import most_common
from tallyboard.operators.totals import (
    revenue_where,
    rows_and_revenue_by,
    compare_totals,
)
from tallyboard.session import materialize, scratch_folder
from tallyboard.sources.folders import publish_table, publishing, write_clustered
from tallyboard.sources.tables import read_order_lines


class ValidationResult(NamedTuple):
    """The clean and quarantine partitions of a validated table. Each row is in exactly one."""

    clean: DataFrame
    quarantine: DataFrame
    """Invalid rows, with the names of the failed rules in ``broken_rules``."""


class RepairResult(NamedTuple):
    """The output table with imputed product lines, and an audit log of the repairs."""

    table: DataFrame
    repairs: DataFrame
    """Rows that had no product line, with the imputed ``filled_line`` and its ``support``."""


def validation_rules() -> dict[str, Column]:
    """Map each rule name to its failure condition. Product returns are valid."""
    return {
        "no_date": isnull("order_date"),
        "future_date": col("order_date") > to_date("loaded_at"),
        "no_product": is_blank("product_line"),
        "no_amount": isnull("quantity_ordered") | isnull("price_each"),
        "no_region": isnull("country") | region_by_territory().isNull(),
    }


def validate_facts(lines: DataFrame, target: str) -> ValidationResult:
    """Partition rows into ``<target>/status=clean`` and ``status=quarantine`` in one pass."""
    spark = lines.sparkSession
    violations = [
        when(condition, rule) for rule, condition in validation_rules().items()
    ]
    is_invalid = coalesce(*violations).isNotNull()
    validated = lines.withColumns(
        {
            "broken_rules": when(is_invalid, array_compact(array(*violations))),
            "status": when(is_invalid, "quarantine").otherwise("clean"),
        }
    )
    with publishing(spark, target) as staging_path:
        write_clustered(validated, staging_path, "status")

    stored = spark.read.schema(validated.schema).parquet(str(target))
    is_clean = col("status") == "clean"
    return ValidationResult(
        stored.filter(is_clean).select(*lines.columns),
        stored.filter(~is_clean).drop("status"),
    )


def validation_summary(validated: ValidationResult) -> DataFrame:
    """Total rows and revenue per rule and for ``passed``. A row counts for each rule it fails."""
    passed = validated.clean.withColumn("outcome", lit("passed"))
    failed = validated.quarantine.withColumn("outcome", explode("broken_rules"))
    outcomes = rows_and_revenue_by(
        passed.unionByName(failed.drop("broken_rules")), "outcome"
    )

    def aggregate_rule(rule: str) -> Column:
        matches_rule = col("outcome") == rule
        return struct(
            lit(rule).alias("rule"),
            or_zero(F.sum(when(matches_rule, col("row_count")))).alias("row_count"),
            revenue_where(matches_rule).alias("revenue"),
        )

    # A global aggregate always returns a row, so rules with no violations are still listed.
    rule_totals = array(*map(aggregate_rule, [*validation_rules(), "passed"]))
    return outcomes.agg(rule_totals.alias("rules")).select(inline("rules"))


def deduplicate_lines(lines: DataFrame, target: str) -> DataFrame:
    """Deduplicate on all columns except ``loaded_at`` and write the earliest load of each row.

    Partial aggregation removes duplicates within each task before the shuffle, even under skew.
    """
    dedup_keys = [name for name in lines.columns if name != "loaded_at"]
    deduplicated = lines.groupBy(*dedup_keys).agg(F.min("loaded_at").alias("loaded_at"))
    return publish_table(deduplicated.select(*lines.columns), target)


def repair_product_lines(lines: DataFrame, target: str) -> RepairResult:
    """Impute missing product lines with the most frequent value for the same product code.

    Unrepairable rows are written unchanged. Rows that have a product line are never shuffled.
    """
    populated = lines.filter(~is_blank("product_line"))
    missing = lines.filter(is_blank("product_line"))
    mode_by_code = materialize(
        drop_null_keys(populated, "product_code")
        .groupBy("product_code", "product_line")
        .agg(count("*").alias("row_count"))
        .groupBy("product_code")
        .agg(
            most_common("product_line").alias("filled_line"),
            F.max("row_count").alias("support"),
        )
    )
    repairs = lookup_join(missing, mode_by_code, ["product_code"], "left")
    repairs = materialize(repairs.fillna({"support": 0}))
    imputed = repairs.withColumn(
        "product_line", coalesce("filled_line", "product_line")
    )
    table = publish_table(populated.unionByName(imputed.select(*lines.columns)), target)
    return RepairResult(table, repairs)


def fact_validation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows that would distort reports and return the affected revenue per rule."""
    target = scratch_folder(spark, "validated")
    validated = validate_facts(read_order_lines(spark, data_dir), target)
    return cast_decimals_to_double(validation_summary(validated))


def repeated_line_removal_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reloaded order lines and compare the monthly totals before and after."""
    lines = read_order_lines(spark, data_dir)
    deduplicated = deduplicate_lines(lines, scratch_folder(spark, "order_lines"))
    totals = compare_totals(
        [order_month(), "product_line"], before=lines, after=deduplicated
    )
    return cast_decimals_to_double(totals)


def product_line_repair_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing product lines and return the affected rows with their revenue."""
    target = scratch_folder(spark, "order_lines")
    repairs = repair_product_lines(read_order_lines(spark, data_dir), target).repairs
    columns = (
        "line_id",
        "product_code",
        "filled_line",
        "support",
        line_revenue().alias("revenue"),
    )
    return cast_decimals_to_double(repairs.select(*columns))
