"""End-to-end pipeline runs, from ingestion to the pass/fail verdict."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakehouse.functions.status import FAILED
from quakehouse.operators.reuse import scratch_scope
from quakehouse.plans.backfill import replay
from quakehouse.plans.ingest import ingest_polls
from quakehouse.plans.refresh import DEFAULT_OPTIONS, RunOptions, run_models
from quakehouse.plans.warehouse import SQL_TABLE_NAMES, Warehouse
from quakehouse.quality.assertions import evaluate, get_builtin_assertions
from quakehouse.quality.own_checks import (
    NO_CUSTOM_CHECKS,
    CustomChecks,
    evaluate_queries,
)
from quakehouse.quality.rules import evaluate_on_layers

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunVerdict:
    """The result of a run: whether a scheduler should mark it as failed, and why.

    ``overall_status`` is ``None`` if the run was aborted because its polls were unusable.
    """

    failed_checks: int
    overall_status: str | None
    polls_usable: bool = True

    @property
    def passed(self) -> bool:
        """Whether the run met its SLA with no failed or errored checks. Warnings still pass."""
        return (
            self.polls_usable
            and not self.failed_checks
            and self.overall_status != FAILED
        )


def run_checks(
    warehouse: Warehouse,
    clock: datetime | None = None,
    custom_checks: CustomChecks = NO_CUSTOM_CHECKS,
    start_date: date | None = None,
) -> int:
    """Validate the stored layers and return the number of assertions that failed or errored.

    Results are written to ``check_results``, ``rule_results``, ``query_results`` and
    ``query_offenders``. ``start_date`` excludes earlier events and is stored as ``tested_from``;
    SQL assertions always run on the full layers. Failures are reported but roll nothing back.
    """
    metadata = {"tested_from": F.lit(start_date).cast("date")}
    assertions = get_builtin_assertions(clock)
    for name, custom_assertions in custom_checks.assertions.items():
        assertions[name] = [*assertions.get(name, ()), *custom_assertions]
    layers = {name: warehouse.tables()[name].read(start_date) for name in assertions}
    warehouse.check_results.replace(
        evaluate(layers, assertions).withColumns(metadata), grouped=True
    )
    if custom_checks.rules is not None:
        rule_results_df = evaluate_on_layers(
            warehouse.layers(start_date), custom_checks.rules
        )
        warehouse.rule_results.replace(rule_results_df.withColumns(metadata))
    if custom_checks.queries:
        run_queries(warehouse, custom_checks.queries)

    failed = (
        read_check_outcomes(warehouse, custom_checks)
        .where(F.col("outcome") != "pass")
        .collect()
    )
    for origin, name, failures, outcome in failed:
        log.warning(
            "%s assertion %s: %s with %s failures", origin, name, outcome, failures
        )
    return len(failed)


def run_queries(warehouse: Warehouse, queries: Mapping[str, str]) -> None:
    """Evaluate SQL assertions on the stored layers and write their results and violations."""
    layers = warehouse.layers()
    tables = layers | {SQL_TABLE_NAMES[name]: df for name, df in layers.items()}
    with scratch_scope():
        results_df, violations_df = evaluate_queries(tables, queries)
        warehouse.query_offenders.replace(violations_df)
        warehouse.query_results.replace(results_df)


def read_check_outcomes(
    warehouse: Warehouse, custom_checks: CustomChecks = NO_CUSTOM_CHECKS
) -> DataFrame:
    """Read the stored outcomes of a run's built-in assertions, custom rules and SQL assertions."""

    def select_outcomes(
        results_df: DataFrame, origin: str, *name_columns: str
    ) -> DataFrame:
        labels = {"origin": F.lit(origin), "name": F.concat_ws(".", *name_columns)}
        return results_df.withColumns(labels).select(*labels, "failures", "outcome")

    outcome = F.when(F.col("passed"), "pass").otherwise("fail")
    builtin_df = warehouse.check_results.read().withColumn("outcome", outcome)
    df = select_outcomes(builtin_df, "standing", "layer", "assertion", "column_name")
    if custom_checks.rules is not None:
        df = df.union(
            select_outcomes(warehouse.rule_results.read(), "rule", "layer", "rule_id")
        )
    if custom_checks.queries:
        df = df.union(
            select_outcomes(warehouse.query_results.read(), "query", "assertion")
        )
    return df


def run_scheduled_job(
    warehouse: Warehouse,
    polls_df: DataFrame,
    snapshot_dir: str,
    options: RunOptions = DEFAULT_OPTIONS,
    after_load: Callable[[DataFrame], None] | None = None,
) -> RunVerdict:
    """Ingest landed polls, run the models and checks, and apply the quality gate."""
    report = ingest_polls(warehouse, polls_df, snapshot_dir, after_load)
    if options.require_usable and not report.passed:
        log.warning("No poll could be used, so the models are not run")
        return RunVerdict(0, None, polls_usable=False)
    return run_models_and_checks(warehouse, options)


def rebuild(
    warehouse: Warehouse,
    snapshot_files_df: DataFrame,
    options: RunOptions = DEFAULT_OPTIONS,
) -> RunVerdict:
    """Rebuild a lost warehouse from snapshots only. The snapshots are not modified."""
    replay(warehouse, snapshot_files_df)
    return run_models_and_checks(warehouse, replace(options, full_refresh=True))


def build_run_report(warehouse: Warehouse) -> DataFrame:
    """Build a single-row report of the warehouse state after the last run."""
    checks_df = warehouse.check_results.read()
    failed, failures = checks_df.agg(
        F.count_if(~F.col("passed")), F.sum("failures")
    ).first()

    def bigint_literal(value: int, name: str):
        return F.lit(value).cast("bigint").alias(name)

    return warehouse.summary.read().select(
        bigint_literal(warehouse.raw.count(), "raw_rows"),
        bigint_literal(warehouse.staging.count(), "staging_rows"),
        F.col("total_records").alias("fact_rows"),
        "latest_event_datetime",
        "major_earthquake_count",
        "freshness_status",
        "overall_status",
        bigint_literal(failed, "failed_checks"),
        bigint_literal(failures, "total_failures"),
        (F.col("overall_status") != FAILED).alias("sla_passed"),
    )


def run_models_and_checks(
    warehouse: Warehouse, options: RunOptions = DEFAULT_OPTIONS
) -> RunVerdict:
    """Run the models, then the assertions, and return a verdict based on both."""
    run_models(warehouse, options)
    failed_checks = run_checks(
        warehouse, options.clock, options.own_checks, options.check_from
    )
    verdict = RunVerdict(
        failed_checks, warehouse.summary.read().first()["overall_status"]
    )
    log.info("%s", verdict)
    return verdict
