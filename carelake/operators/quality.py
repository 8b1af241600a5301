"""Data-quality checks as Spark aggregates.

A check yields one report row: ``table_name, check_name, column_name,
element_count, unexpected_count, success``.  Checks report and never filter.
All checks of one table are evaluated in one two-level aggregate over one
scan (further uniqueness checks on other columns add one grouped aggregate
each).  Only the small report ever reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["table_name", "check_name", "column_name", "element_count", "unexpected_count",
                  "success"]


@dataclass(frozen=True)
class Check:
    kind: str                 # not_null, unique, row_count_between, time_order, values_between
    columns: tuple[str, ...]  # the checked columns; empty for row counts
    params: dict = field(default_factory=dict)

    @property
    def column_name(self) -> str:
        return ",".join(self.columns) if self.columns else "*"


def not_null(col: str) -> Check:
    return Check("not_null", (col,))


def unique(col: str) -> Check:
    return Check("unique", (col,))


def row_count_between(low: int, high: int) -> Check:
    return Check("row_count_between", (), {"min": low, "max": high})


def time_order(start: str, end: str) -> Check:
    return Check("time_order", (start, end))


def values_between(col: str, low: float, high: float, mostly: float = 1.0) -> Check:
    return Check("values_between", (col,), {"min": low, "max": high, "mostly": mostly})


def _success(check: Check, unexpected: Column, valued: Column | None) -> Column:
    if check.kind == "values_between":
        mostly = Decimal(str(check.params.get("mostly", 1.0)))
        # passes when the in-range share of non-NULL values is at least `mostly`,
        # or when there is no non-NULL value at all
        in_range = (valued - unexpected).cast("decimal(38,0)")
        needed = valued.cast("decimal(38,0)") * F.lit(mostly)
        return (valued == 0) | (in_range >= needed)
    return unexpected == 0


def duplicate_counts(df: DataFrame, col: str) -> DataFrame:
    """One row: total rows, rows whose non-NULL value repeats, and the repeated values.

    The grouped count is combined map-side, so a hot value costs one row per
    partition in the shuffle.
    """
    per_value = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    repeated = F.col(col).isNotNull() & (F.col("n") > 1)
    return per_value.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(repeated, F.col("n"))), F.lit(0)).cast("long").alias("repeated_rows"),
        F.count_if(repeated).cast("long").alias("repeated_values"),
    )


def _indicators(check: Check) -> tuple[Column, Column]:
    """Per-row 0/1 columns whose sums give a check's unexpected and non-NULL counts."""
    one, zero = F.lit(1), F.lit(0)
    if check.kind == "not_null":
        return F.when(F.col(check.columns[0]).isNull(), one).otherwise(zero), zero
    if check.kind == "time_order":
        start, end = check.columns
        return F.when(F.col(start) > F.col(end), one).otherwise(zero), zero
    if check.kind == "values_between":
        c = F.col(check.columns[0])
        inside = c.between(F.lit(check.params["min"]), F.lit(check.params["max"]))
        return F.when(c.isNotNull() & ~inside, one).otherwise(zero), F.when(c.isNotNull(), one).otherwise(zero)
    return zero, zero


def run_suite(df: DataFrame, table_name: str, checks: list[Check]) -> DataFrame:
    """Evaluate all checks of one table and return one report row per check, in order.

    The counters and the first uniqueness check share one two-level
    aggregate: rows are grouped by the unique column (combined map-side, and
    free of a further exchange when the table is already partitioned by that
    key), then the per-value counts and indicator sums are summed globally, so
    the table is computed and scanned once.
    """
    uniques = [c for c in checks if c.kind == "unique"]
    counters = [c for c in checks if c.kind != "unique"]
    first_unique = uniques[0] if uniques else None
    if first_unique is not None:
        key = first_unique.columns[0]
        per = df.groupBy(key).agg(
            F.count(F.lit(1)).alias("_n"),
            *[F.sum(_indicators(c)[0]).alias(f"_u{i}") for i, c in enumerate(counters)],
            *[F.sum(_indicators(c)[1]).alias(f"_v{i}") for i, c in enumerate(counters)])
        repeated = F.col(key).isNotNull() & (F.col("_n") > 1)
        agg = per.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n"),
                      *[F.coalesce(F.sum(f"_u{i}"), F.lit(0)).cast("long").alias(f"u{i}") for i in range(len(counters))],
                      *[F.coalesce(F.sum(f"_v{i}"), F.lit(0)).cast("long").alias(f"v{i}") for i in range(len(counters))],
                      F.coalesce(F.sum(F.when(repeated, F.col("_n"))), F.lit(0)).cast("long").alias("dup_rows"))
    else:
        agg = df.agg(F.count(F.lit(1)).alias("n"),
                     *[F.coalesce(F.sum(_indicators(c)[0]), F.lit(0)).cast("long").alias(f"u{i}")
                       for i, c in enumerate(counters)],
                     *[F.coalesce(F.sum(_indicators(c)[1]), F.lit(0)).cast("long").alias(f"v{i}")
                       for i, c in enumerate(counters)])
    rows = []
    for i, c in enumerate(counters):
        if c.kind == "row_count_between":
            ok = F.col("n").between(F.lit(c.params["min"]), F.lit(c.params["max"]))
            unexpected = F.when(ok, F.lit(0)).otherwise(F.lit(1)).cast("long")
        else:
            unexpected = F.col(f"u{i}")
        rows.append(F.struct(
            F.lit(checks.index(c)).alias("ord"), F.lit(table_name).alias("table_name"),
            F.lit(c.kind).alias("check_name"), F.lit(c.column_name).alias("column_name"),
            F.col("n").alias("element_count"), unexpected.alias("unexpected_count"),
            _success(c, unexpected, F.col(f"v{i}")).alias("success")))
    if first_unique is not None:
        rows.append(F.struct(
            F.lit(checks.index(first_unique)).alias("ord"), F.lit(table_name).alias("table_name"),
            F.lit("unique").alias("check_name"), F.lit(first_unique.column_name).alias("column_name"),
            F.col("n").alias("element_count"), F.col("dup_rows").alias("unexpected_count"),
            (F.col("dup_rows") == 0).alias("success")))
    parts = [agg.select(F.inline(F.array(*rows)))]
    for c in uniques[1:]:
        dup = duplicate_counts(df, c.columns[0])
        parts.append(dup.select(
            F.lit(checks.index(c)).alias("ord"), F.lit(table_name).alias("table_name"),
            F.lit(c.kind).alias("check_name"), F.lit(c.column_name).alias("column_name"),
            F.col("rows").alias("element_count"), F.col("repeated_rows").alias("unexpected_count"),
            (F.col("repeated_rows") == 0).alias("success")))
    report = reduce(lambda a, b: a.unionByName(b), parts)
    return report.select(*REPORT_COLUMNS, "ord")


def combine_reports(reports: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), reports).drop("ord")


def model_test_report(df: DataFrame, model_name: str, not_null_cols: list[str],
                      unique_cols: list[str]) -> DataFrame:
    """Key tests of a model: failures are NULL rows, or repeated non-NULL values.

    NULL counts and the first uniqueness test share one two-level aggregate,
    as in ``run_suite``.
    """
    def struct(test: str, col: str, failures) -> Column:
        return F.struct(F.lit(model_name).alias("model_name"), F.lit(test).alias("test_name"),
                        F.lit(col).alias("column_name"), failures.cast("long").alias("failures"))

    nulls = [F.when(F.col(c).isNull(), F.lit(1)).otherwise(F.lit(0)) for c in not_null_cols]
    if unique_cols:
        key = unique_cols[0]
        per = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"),
                                  *[F.sum(x).alias(f"_z{i}") for i, x in enumerate(nulls)])
        repeated = F.col(key).isNotNull() & (F.col("_n") > 1)
        agg = per.agg(*[F.coalesce(F.sum(f"_z{i}"), F.lit(0)).alias(f"z{i}") for i in range(len(nulls))],
                      F.count_if(repeated).alias("_dups"))
        rows = [struct("not_null", c, F.col(f"z{i}")) for i, c in enumerate(not_null_cols)]
        rows.append(struct("unique", key, F.col("_dups")))
    else:
        agg = df.agg(*[F.coalesce(F.sum(x), F.lit(0)).alias(f"z{i}") for i, x in enumerate(nulls)])
        rows = [struct("not_null", c, F.col(f"z{i}")) for i, c in enumerate(not_null_cols)]
    parts = [agg.select(F.inline(F.array(*rows)))]
    for c in unique_cols[1:]:
        dup = duplicate_counts(df, c)
        parts.append(dup.select(F.lit(model_name).alias("model_name"), F.lit("unique").alias("test_name"),
                                F.lit(c).alias("column_name"), F.col("repeated_values").alias("failures")))
    report = reduce(lambda a, b: a.unionByName(b), parts)
    return report.withColumn("success", F.col("failures") == 0)


class QualityGateFailed(RuntimeError):
    """Raised when at least one suite failed; carries the per-table gate rows."""

    def __init__(self, failed: list[str]):
        super().__init__("quality gate failed for: " + ", ".join(failed))
        self.failed = failed


def quality_gate(report: DataFrame) -> DataFrame:
    """One row per table: success when all its checks pass, and the failing check count."""
    return report.groupBy("table_name").agg(
        F.bool_and("success").alias("success"),
        F.count_if(~F.col("success")).cast("long").alias("failed_checks"))


def enforce_gate(gate: DataFrame) -> None:
    """End the run with failure when any suite failed; all suites are already evaluated."""
    failed = [r["table_name"] for r in gate.filter(~F.col("success")).select("table_name").collect()]
    if failed:
        raise QualityGateFailed(sorted(failed))
