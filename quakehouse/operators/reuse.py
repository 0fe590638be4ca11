"""Materialization and caching helpers that avoid recomputation. All tolerate executor loss."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quakehouse.session import session_settings
from quakehouse.storage import Folder, ScratchFolder

# Spark's default INT96 timestamps have no statistics, which prevents data skipping on time filters.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# A materialized step's shuffle files are never read again, so cleanup need not wait for the GC.
# Small Arrow batches limit Python worker memory regardless of row width.
_MATERIALIZE_SETTINGS = {
    **PARQUET_SETTINGS,
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "3m",
}

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir``, kept until its scope or the application ends."""
    return _create_folder(spark, label).location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside a ``with`` block on exit."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, using the ``reader`` session if given.

    This truncates the lineage and gives downstream steps column pruning and accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'step')}/rows"
    return _write_and_read(rows, path, reader or spark)


@dataclass(frozen=True)
class MaterializedStep:
    """A materialized DataFrame, the metrics observed while writing it, and a cleanup callback."""

    rows: DataFrame
    count: int
    totals: dict
    discard: Callable[[], None]


def store(rows: DataFrame, **aggregates: Column) -> MaterializedStep:
    """Like ``materialize``, but with observed metrics and per-step cleanup for iterative jobs."""
    folder = _create_folder(rows.sparkSession, "step")
    observation = Observation()
    metric_cols = [
        agg.alias(name) for name, agg in {"count": F.count("*"), **aggregates}.items()
    ]
    observed_df = rows.observe(observation, *metric_cols)
    materialized_df = _write_and_read(
        observed_df, f"{folder.location}/rows", rows.sparkSession
    )
    metrics = observation.get
    return MaterializedStep(materialized_df, metrics["count"], metrics, folder.discard)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost cache blocks are recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that downstream filters do not re-evaluate them.

    Catalyst pushes a filter below a projection by inlining the projected expression. It cannot do
    that through a generator, so the columns are produced by a single-row generator.
    """
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    passthrough_cols = [name for name in rows.columns if name not in columns]
    return rows.select(*passthrough_cols, F.inline(F.array(values)))


def _write_and_read(rows: DataFrame, path: str, reader: SparkSession) -> DataFrame:
    with session_settings(rows.sparkSession, _MATERIALIZE_SETTINGS):
        rows.write.parquet(path)
    return reader.read.schema(rows.schema).parquet(path)


def _create_folder(spark: SparkSession, label: str) -> ScratchFolder:
    folder = ScratchFolder(spark, _get_checkpoint_root(spark), label)
    if scope := _scope.get():
        scope.callback(folder.discard)
    return folder


def _get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a folder in its SQL warehouse."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    warehouse_dir = Folder(spark, spark.conf.get("spark.sql.warehouse.dir")).location
    if warehouse_dir.startswith("file:") and not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"{warehouse_dir}/_scratch"
