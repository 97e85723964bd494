"""Infer data quality rules from a baseline snapshot and validate them on the next one before they are adopted.

The baseline also contains dirty data, so a rule is suggested if nearly all rows satisfy it. It holds on
the next snapshot if its violation rate has not increased by more than chance would explain.
"""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import named, total
from touchline.functions.text import map_labels, strip
from touchline.jobs import job
from touchline.operators.keys import lookup
from touchline.operators.profiling import COLUMN_KEY, value_counts
from touchline.operators.quality import (
    InRange,
    NotNull,
    OneOf,
    Rule,
    Unique,
    run_checks,
)
from touchline.session import run_concurrently
from touchline.sources.dataset import first_snapshot, next_snapshot
from touchline.sources.workspace import materialize

# Maximum violation rate allowed in the baseline snapshot; higher for keys, which also contain duplicates.
TOLERANCE = 0.02
KEY_TOLERANCE = 0.10

_TAIL_FRACTION = 0.005
_MAX_BIGINT = 2**63 - 1


def _collect_column_stats(tables: Mapping[str, DataFrame]) -> list[Row]:
    """Return one row per column with its total, non-null and distinct counts and its frequent ``labels``.

    A trimmed string is frequent if it occurs more than once and makes up at least ``_TAIL_FRACTION`` of the
    non-null values, so each column has at most 200 labels.
    """
    counts = materialize(value_counts(tables))
    is_not_null = F.isnotnull("number") | F.isnotnull("text")
    column_stats = materialize(
        counts.groupBy(*COLUMN_KEY).agg(
            F.sum("rows").alias("rows"),
            total(F.when(is_not_null, F.col("rows"))).alias("filled"),
            F.count_if(is_not_null).alias("distinct"),
        )
    )
    label_counts = counts.groupBy(*COLUMN_KEY, strip("text").alias("label")).agg(
        F.sum("rows").alias("uses")
    )
    frequent_labels = (
        lookup(
            label_counts.filter((F.col("label") != "") & (F.col("uses") > 1)),
            column_stats,
            COLUMN_KEY,
        )
        .filter(F.col("uses") >= _TAIL_FRACTION * F.col("filled"))
        .groupBy(*COLUMN_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("label", "uses"))).alias(
                "labels"
            )
        )
    )
    return column_stats.join(frequent_labels, COLUMN_KEY, "left").collect()


def _compute_quantiles(df: DataFrame) -> dict[str, list[int] | None]:
    """Compute the approximate lower-tail, median and upper-tail quantiles of each integer column, excluding ids."""
    measure_cols = [
        name
        for name, dtype in df.dtypes
        if dtype in ("int", "bigint") and not name.endswith("_id")
    ]
    quantiles = [
        F.percentile_approx(
            named(name), [_TAIL_FRACTION, 0.5, 1 - _TAIL_FRACTION]
        ).alias(name)
        for name in measure_cols
    ]
    return df.agg(*quantiles).first().asDict() if measure_cols else {}


def _widen_bounds(low: int, median: int, high: int) -> tuple[int, int]:
    """Widen the quantile bounds to allow for rare but valid values.

    A non-negative lower bound stays non-negative. Long-tailed amounts, such as market values, scale multiplicatively,
    so their upper bound is extended to ``high`` times the ratio of ``high`` to ``median``.
    """
    slack = max((high - low) // 2, 1)
    scaled_high = high * high // median if low > 0 and high > 2 * median else high
    return max(low - slack, 0) if low >= 0 else low - slack, min(
        max(high + slack, scaled_high), _MAX_BIGINT
    )


def _suggest_column_rules(stats: Row, quantiles: list[int] | None) -> Iterator[Rule]:
    column_key = (stats.table_name, stats.column_name)
    if stats.filled >= (1 - TOLERANCE) * stats.rows:
        yield NotNull(*column_key)
    if (
        stats.column_name.endswith("_id")
        and stats.distinct >= (1 - KEY_TOLERANCE) * stats.rows
    ):
        yield Unique(stats.table_name, (stats.column_name,))
    if quantiles:
        yield InRange(*column_key, *_widen_bounds(*quantiles))
    if stats.labels and sum(stats.labels.values()) >= (1 - TOLERANCE) * stats.filled:
        yield OneOf(*column_key, tuple(sorted(stats.labels)))


def suggest_rules(spark: SparkSession, tables: Mapping[str, DataFrame]) -> list[Rule]:
    """Suggest not-null, uniqueness, range and allowed-value rules that nearly all rows satisfy, for ``run_checks``."""
    quantiles = run_concurrently(
        spark, lambda name: _compute_quantiles(tables[name]), tables
    )
    column_stats = sorted(
        _collect_column_stats(tables),
        key=lambda stats: (stats.table_name, stats.column_name),
    )
    return [
        rule
        for stats in column_stats
        for rule in _suggest_column_rules(
            stats, quantiles[stats.table_name].get(stats.column_name)
        )
    ]


def _describe_rule(rule: Rule) -> str:
    match rule:
        case InRange():
            return f"between {rule.minimum} and {rule.maximum}"
        case OneOf():
            return f"one of {', '.join(rule.values)}"
        case Unique():
            return "unique"
    return "not null"


def validate_rules(
    rules: Sequence[Rule],
    baseline_tables: Mapping[str, DataFrame],
    validation_tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Report each rule's violation counts in both snapshots and whether it ``holds`` on the validation snapshot.

    A rule holds unless violations exceed the count expected from the baseline rate by over three standard deviations.
    ``learned_rows`` is the rule's support; rules with low support are still reported, for manual review.
    """
    join_keys = ["table_name", "column_name", "check_type"]

    def count_violations(tables: Mapping[str, DataFrame], prefix: str) -> DataFrame:
        counts = run_checks(tables, rules).select(
            *join_keys, "violation_count", "total_rows"
        )
        return counts.toDF(*join_keys, f"{prefix}_violations", f"{prefix}_rows")

    descriptions = {
        f"{rule.table}.{rule.column}.{rule.check_type}": _describe_rule(rule)
        for rule in rules
    }
    expected_count = F.try_divide("learned_violations", "learned_rows") * F.col(
        "next_rows"
    )
    return (
        count_violations(baseline_tables, "learned")
        .join(count_violations(validation_tables, "next"), join_keys, "left")
        .select(
            *join_keys,
            map_labels(F.concat_ws(".", *join_keys), descriptions).alias("rule"),
            "learned_violations",
            "learned_rows",
            "next_violations",
            "next_rows",
            (F.col("next_violations") <= expected_count + 3 * F.sqrt(expected_count))
            .eqNullSafe(True)
            .alias("holds"),
        )
    )


@job
def dq_rule_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest data quality rules from the first snapshot and validate each against the next snapshot."""
    baseline_tables = first_snapshot(spark, data_dir)
    return validate_rules(
        suggest_rules(spark, baseline_tables),
        baseline_tables,
        next_snapshot(spark, data_dir),
    )
