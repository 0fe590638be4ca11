"""Data quality assertions. Each one returns its violations and passes when there are none."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakehouse.functions.classes import DEPTH_CLASSES, MAGNITUDE_CLASSES
from quakehouse.functions.geo import MONITORED_AREA, Area
from quakehouse.functions.status import STATUSES
from quakehouse.functions.times import HOUR, instant, add_micros


@dataclass(frozen=True)
class RowAssertion:
    """Reports one failure per row matching ``offends``, which can be any predicate."""

    name: str
    column: str
    offends: Column

    def offenders(self, df: DataFrame) -> DataFrame:
        """Return the rows that violate the assertion."""
        return df.where(self.offends)


@dataclass(frozen=True)
class ValueAssertion:
    """Reports one failure per value found in more than ``tolerated`` rows matching ``suspect``."""

    name: str
    column: str
    suspect: Column
    tolerated: int = 0

    def offenders(self, df: DataFrame) -> DataFrame:
        """Return the values that violate the assertion, with their row counts in ``n_records``."""
        counts_df = (
            df.where(self.suspect)
            .groupBy(self.column)
            .agg(F.count("*").alias("n_records"))
        )
        return counts_df.where(F.col("n_records") > self.tolerated)


Assertion = RowAssertion | ValueAssertion


def not_null(column: str) -> RowAssertion:
    """Assert that the column contains no nulls."""
    return RowAssertion("not_null", column, F.col(column).isNull())


def unique(column: str) -> ValueAssertion:
    """Assert that the column contains no duplicate values. Nulls pass."""
    return ValueAssertion("unique", column, F.col(column).isNotNull(), tolerated=1)


def accepted_values(column: str, values: Sequence) -> ValueAssertion:
    """Assert that the column contains only the given values. Nulls pass."""
    is_invalid = F.col(column).isNotNull() & ~F.col(column).isin(list(values))
    return ValueAssertion("accepted_values", column, is_invalid)


def bounding_box(area: Area = MONITORED_AREA) -> RowAssertion:
    """Assert that latitude and longitude are within the area. A null is not a violation."""
    return RowAssertion("bounding_box", "coordinates", ~area.contains())


def positive(column: str) -> RowAssertion:
    """Assert that the column contains no zero or negative values."""
    return RowAssertion("positive", column, F.col(column) <= 0)


def no_future(column: str, clock: datetime | None = None) -> RowAssertion:
    """Assert that no timestamp is over an hour after ``clock``, a sign of a wrong UTC offset."""
    return RowAssertion(
        "no_future", column, F.col(column) > add_micros(instant(clock), HOUR)
    )


def sql_assertion(condition: str) -> RowAssertion:
    """Assert that no row matches the Spark SQL condition."""
    return RowAssertion("forbidden", condition, F.expr(condition))


def get_builtin_assertions(clock: datetime | None = None) -> dict[str, list[Assertion]]:
    """Return the fifteen assertions evaluated after every model run, keyed by layer."""
    common = [
        unique("event_id"),
        *map(not_null, ("event_id", "event_datetime", "magnitude")),
    ]
    return {
        "staging": [
            *common,
            accepted_values("magnitude_category", MAGNITUDE_CLASSES),
            accepted_values("depth_category", DEPTH_CLASSES),
            bounding_box(),
            positive("magnitude"),
            no_future("event_datetime", clock),
        ],
        "fact": common,
        "summary": [
            not_null("overall_status"),
            accepted_values("overall_status", STATUSES),
        ],
    }


def evaluate(
    layers: Mapping[str, DataFrame], assertions: Mapping[str, Sequence[Assertion]]
) -> DataFrame:
    """Evaluate the assertions and return one row for each, with its ``failures`` count.

    All assertions on a layer share one scan, except those that need a row count per value.
    """

    def summarize(
        layer: str, df: DataFrame, counts: list[tuple[Assertion, Column]]
    ) -> DataFrame:
        result_structs = [
            F.struct(
                F.lit(layer).alias("layer"),
                F.lit(check.name).alias("assertion"),
                F.lit(check.column).alias("column_name"),
                count.alias("failures"),
            )
            for check, count in counts
        ]
        return df.agg(F.array(*result_structs).alias("results")).select(
            F.inline("results")
        )

    dfs = []
    for layer, layer_checks in assertions.items():
        single_scan_checks = []
        for check in layer_checks:
            if isinstance(check, ValueAssertion) and check.tolerated:
                dfs.append(
                    summarize(
                        layer, check.offenders(layers[layer]), [(check, F.count("*"))]
                    )
                )
            else:
                single_scan_checks.append(check)
        if single_scan_checks:
            dfs.append(
                summarize(layer, *_count_violations(layers[layer], single_scan_checks))
            )
    return reduce(DataFrame.union, dfs).withColumn("passed", F.col("failures") == 0)


def find_null_cells(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str]
) -> DataFrame:
    """Return ``id_columns`` and ``column_name`` for each null in ``columns``, using one scan."""
    checks = [not_null(column) for column in columns]
    names = F.array_compact(
        F.array(*[F.when(check.offends, check.column) for check in checks])
    )
    violations_df = df.where(reduce(or_, [check.offends for check in checks]))
    return violations_df.select(
        *id_columns, F.explode(names).alias("column_name")
    ).distinct()


def find_unaccepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Return ``accepted_values`` violations as strings, so they can be unioned across columns."""
    violations_df = accepted_values(column, values).offenders(df)
    return violations_df.select(
        F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("offending_value"),
        "n_records",
    )


def _count_violations(
    df: DataFrame, assertions: Sequence[Assertion]
) -> tuple[DataFrame, list[tuple[Assertion, Column]]]:
    """Return violation counts grouped by invalid values, and each assertion's final aggregate."""
    group_columns = []
    partial_aggs = [F.count("*")]
    final_aggs = []
    for index, check in enumerate(assertions):
        name = f"offences_{index}"
        if isinstance(check, RowAssertion):
            partial_aggs.append(F.count_if(check.offends).alias(name))
            final_aggs.append((check, F.coalesce(F.sum(name), F.lit(0))))
        else:
            group_columns.append(F.when(check.suspect, F.col(check.column)).alias(name))
            final_aggs.append((check, F.count_distinct(name)))
    return df.groupBy(*group_columns).agg(*partial_aggs), final_aggs
