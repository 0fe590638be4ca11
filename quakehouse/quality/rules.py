"""Data quality rules defined as table rows, so adding a rule requires no code change."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    StringType,
    StructField,
    TimestampType,
)

from quakehouse.operators.joins import lookup_join

# Supported rule kinds and the column type each one applies to.
RULE_KINDS = {
    "not_null": DataType,
    "unique": DataType,
    "accepted_values": StringType,
    "range": DoubleType,
}


def evaluate_on_layers(layers: Mapping[str, DataFrame], rules: DataFrame) -> DataFrame:
    """Run ``evaluate_rules`` on every layer that contains a rule's column.

    An optional ``layer`` column restricts a rule to one layer. A rule that matches no layer is
    reported as an error under the layer ``none``.
    """
    target_layer = F.col("layer") if "layer" in rules.columns else F.lit(None)
    layer_filters = {
        name: F.col("column_name").isin(df.columns)
        & (target_layer.isNull() | (target_layer == name))
        for name, df in layers.items()
    }
    results = [
        evaluate_rules(df, rules.where(layer_filters[name])).select(
            F.lit(name).alias("layer"), "*"
        )
        for name, df in layers.items()
    ]
    unmatched_rules = rules.where(~reduce(or_, layer_filters.values()).eqNullSafe(True))
    results.append(
        unmatched_rules.select(F.lit("none"), "rule_id", F.lit(None), F.lit("error"))
    )
    return reduce(DataFrame.union, results)


def evaluate_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``failures`` and ``outcome`` per ``rule_id``; a schema mismatch yields ``error``.

    The input is scanned once regardless of the number of rules: it is aggregated into counts per
    column and value, and the rules are joined to those counts.
    """
    matches_schema = _matches_schema(df)
    valid_rules = rules.where(matches_schema)
    # Collects at most one row per input column.
    needs_values = (
        valid_rules.groupBy("column_name")
        .agg(F.max(F.col("rule_kind") != "not_null"))
        .collect()
    )
    failure_counts = rules.select(
        "rule_id", F.when(matches_schema, 0).cast("bigint").alias("failures")
    )
    if needs_values:
        value_counts = _value_counts(df, dict(needs_values))
        joined = lookup_join(value_counts, valid_rules, ["column_name"], spread_by="*")
        failure_counts = failure_counts.union(
            joined.select("rule_id", _value_failure_count())
        )
    failures = F.sum("failures")
    outcome = (
        F.when(failures == 0, "pass").when(failures > 0, "fail").otherwise("error")
    )
    return failure_counts.groupBy("rule_id").agg(
        failures.alias("failures"), outcome.alias("outcome")
    )


def _matches_schema(df: DataFrame) -> Column:
    matches = F.lit(False)
    for kind, column_type in RULE_KINDS.items():
        names = [
            field.name for field in df.schema if isinstance(field.dataType, column_type)
        ]
        matches |= (F.col("rule_kind") == kind) & F.col("column_name").isin(names)
    return matches


def _value_counts(df: DataFrame, needs_values: dict[str, bool]) -> DataFrame:
    """Count rows per column and value. A column checked only for nulls yields up to two rows."""

    def to_value_struct(field: StructField) -> Column:
        value = df[field.name]
        text = F.lit(None)
        number = F.lit(None)
        if needs_values[field.name]:
            if isinstance(field.dataType, DoubleType):
                number = value
            else:
                text = (
                    F.unix_micros(value)
                    if isinstance(field.dataType, TimestampType)
                    else value
                )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            value.isNull().alias("is_null"),
            text.cast("string").alias("text"),
            number.cast("double").alias("number"),
        )

    unpivoted = df.select(
        F.inline(F.array(*[to_value_struct(df.schema[name]) for name in needs_values]))
    )
    return unpivoted.groupBy(*unpivoted.columns).agg(F.count("*").alias("n_records"))


def _value_failure_count() -> Column:
    kind = F.col("rule_kind")
    count = F.col("n_records")
    number = F.col("number")
    is_accepted = F.array_contains("accepted_values", F.col("text")).eqNullSafe(True)
    is_out_of_range = (number < F.col("min_value")) | (number > F.col("max_value"))
    return (
        F.when(F.col("is_null"), F.when(kind == "not_null", count))
        .when((kind == "unique") & (count > 1), 1)
        .when((kind == "accepted_values") & ~is_accepted, 1)
        .when((kind == "range") & is_out_of_range, count)
    )
