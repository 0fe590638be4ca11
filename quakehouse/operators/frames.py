"""Helpers for creating and reshaping DataFrames."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def to_struct_type(schema: StructType | str) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small local relation, which unlike a parallelized list needs no Python workers."""
    schema = to_struct_type(schema)
    row_dicts = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan only if its partition count is under half the default parallelism.

    Compressed feed text is small on disk but costly to parse, so a modest input would otherwise
    keep one core busy and the others idle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def latest_by(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest full row per key by ``order``. Tied rows must be exact duplicates.

    Partial aggregation means each task shuffles one row per key, however often the key repeats.
    """
    value_struct = F.struct(*[name for name in rows.columns if name not in keys])
    latest_df = rows.groupBy(*keys).agg(
        F.max_by(value_struct, F.struct(*order)).alias("_last")
    )
    return latest_df.select(*keys, "_last.*").select(*rows.columns)


@dataclass(frozen=True)
class SchemaChange:
    """Column differences between two schemas. Falsy if there are none."""

    added: tuple[str, ...]
    dropped: tuple[str, ...]
    retyped: tuple[str, ...]

    @classmethod
    def between(cls, old: StructType, new: StructType) -> "SchemaChange":
        """Compare schemas by column name and type, ignoring column order and nullability."""
        old_types, new_types = (
            {f.name: f.dataType.simpleString() for f in schema} for schema in (old, new)
        )
        return cls(
            added=tuple(name for name in new_types if name not in old_types),
            dropped=tuple(name for name in old_types if name not in new_types),
            retyped=tuple(
                name
                for name in new_types
                if old_types.get(name, new_types[name]) != new_types[name]
            ),
        )

    def __bool__(self) -> bool:
        return bool(self.added or self.dropped or self.retyped)


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Conform rows to ``schema``: drop extra columns, cast types, add missing columns as null."""
    change = SchemaChange.between(rows.schema, schema)
    if not change:
        return rows.select(*schema.names)
    return rows.select(
        [
            (F.lit(None) if field.name in change.added else F.col(field.name))
            .cast(field.dataType.simpleString())
            .alias(field.name)
            for field in schema
        ]
    )
