"""User-defined checks for a run, and evaluation of SQL assertions."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakehouse.functions.documents import JSON_OUTPUT
from quakehouse.operators.frames import create_local_df
from quakehouse.operators.reuse import store
from quakehouse.quality.assertions import Assertion
from quakehouse.storage import Folder

log = logging.getLogger(__name__)

_RESULTS_SCHEMA = "assertion STRING, failures BIGINT, outcome STRING, reason STRING"
_VIOLATIONS_SCHEMA = "assertion STRING, offender STRING"


@dataclass(frozen=True, eq=False)
class CustomChecks:
    """Custom checks: declarative ``rules``, SQL ``queries`` by name and ``assertions`` by table."""

    rules: DataFrame | None = None
    queries: Mapping[str, str] = field(default_factory=dict)
    assertions: Mapping[str, Sequence[Assertion]] = field(default_factory=dict)


NO_CUSTOM_CHECKS = CustomChecks()


def read_queries(spark: SparkSession, location: str) -> dict[str, str]:
    """Read a folder's ``.sql`` files by name. Raise if there are none, as that suggests a mistake."""
    folder = Folder(spark, location)
    filenames = [name for name in folder.names() if name.endswith(".sql")]
    if not filenames:
        raise FileNotFoundError(f"There are no .sql files in {location}")
    return {name.removesuffix(".sql"): folder.read_text(name) for name in filenames}


def evaluate_queries(
    tables: Mapping[str, DataFrame], queries: Mapping[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Run Spark SQL queries on the named tables. Return one result per query, and the violations.

    A query fails if it returns rows. Each distinct row is a violation, serialized as a string if it
    has one column and as JSON otherwise. A query that cannot run is reported as an ``error`` with a
    ``reason``, and the remaining queries still run.
    """
    spark = next(iter(tables.values())).sparkSession
    results = []
    violations_df = create_local_df(spark, [], _VIOLATIONS_SCHEMA)
    for name, query in queries.items():
        try:
            stored = store(_find_violations(spark, tables, query))
        except (PySparkException, Py4JJavaError) as error:
            cause = (
                error.java_exception.toString()
                if isinstance(error, Py4JJavaError)
                else error
            )
            reason = str(cause).strip().partition("\n")[0]
            log.warning("The assertion %s cannot be evaluated: %s", name, reason)
            results.append((name, None, "error", reason))
        else:
            results.append(
                (name, stored.count, "fail" if stored.count else "pass", None)
            )
            violations_df = violations_df.union(
                stored.rows.select(F.lit(name), "offender")
            )
    return create_local_df(spark, results, _RESULTS_SCHEMA), violations_df


def _find_violations(
    spark: SparkSession, tables: Mapping[str, DataFrame], query: str
) -> DataFrame:
    """Return a query's distinct violations. It runs as a subquery so it cannot modify a table."""
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    subquery = query.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    df = spark.sql(f"WITH {ctes} SELECT * FROM ({subquery}\n)", **tables)
    value = df[0] if len(df.columns) == 1 else F.to_json(F.struct("*"), JSON_OUTPUT)
    return df.select(
        F.coalesce(value.cast("string"), F.lit("null")).alias("offender")
    ).distinct()
