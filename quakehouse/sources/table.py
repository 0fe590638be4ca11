"""Day-partitioned Parquet tables with atomic commits.

Overwriting Parquet in place loses rows if the job fails midway. Instead, each write puts the
affected partitions in a new folder, then commits a small JSON index of the table's current folders.
Readers see the previous version until the commit, and a failed job leaves the table unchanged.
Files are never overwritten or deleted. A table supports only one writer at a time.
"""

import json
import logging
import uuid
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from quakehouse.functions.times import utc_date
from quakehouse.operators.frames import (
    SchemaChange,
    to_struct_type,
    conform_to_schema,
    create_local_df,
)
from quakehouse.operators.joins import split_by_bloom_filter
from quakehouse.operators.reuse import PARQUET_SETTINGS, cached, scratch_scope
from quakehouse.session import session_settings
from quakehouse.storage import Folder

log = logging.getLogger(__name__)

_UNDATED = "undated"
_ADOPTED = "adopted"
_PARTITION_DISCOVERY_PREFIX = "spark.sql.sources.parallelPartitionDiscovery"

# Outside object stores, listing up to this many folders serially is faster than launching a job.
_PARALLEL_LISTING_THRESHOLDS = {"file": 500, "hdfs": 500}

# Partition statistics are small and collected to the driver, so use one job and one reducer.
_SINGLE_JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "1",
}

# Small writes are dominated by opening one file per day, so parallelize them across cores too.
_WRITE_SETTINGS = {
    **PARQUET_SETTINGS,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1kb",
    "spark.sql.parquet.compression.codec": "zstd",
}

# A merge into at least this many existing rows copies the unchanged ones without a shuffle.
# Files below the size threshold are still shuffled, which compacts them and limits fragmentation.
_COPY_MIN_ROWS = 100_000
_COPY_MIN_FILE_BYTES = 256 * 1024


@dataclass(frozen=True)
class _Partition:
    """A day partition folder, with its row count and max timestamp (micros) per marked column."""

    day: str
    path: str
    rows: int | None = None
    marks: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class _TableIndex:
    """Metadata for one committed table version."""

    version: int = 0
    schema: dict | None = None
    parts: Sequence[_Partition] = ()
    batch_id: int | None = None
    foreign_keys: bool = False


class Table:
    """A Parquet table, optionally partitioned by the UTC date of ``day_column``.

    If ``marked`` lists timestamp columns, the index records each folder's row count and max
    timestamps. Counts, high-water marks and incremental reads then avoid a full table scan.

    Writes accept an optional, increasing ``batch_id`` that is committed with the data. A batch that
    is already committed is skipped, so retries are idempotent. Set ``grouped`` to skip the shuffle
    when the rows come directly from a table with the same day partitioning.

    If the incoming columns differ from the table's, existing rows are migrated to the new schema
    in the same commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        day_column: str | None = None,
        marked: Sequence[str] = (),
    ):
        self.spark = spark
        self.location = location
        self.day_column = day_column
        self._marked = marked
        self._folder = Folder(spark, location)
        self._known = _TableIndex()

    def exists(self) -> bool:
        """Return whether any version, even an empty one, has been committed."""
        return self._index().version > 0

    def is_empty(self) -> bool:
        """Return whether the table is missing or has no data files."""
        return not self._index().parts

    def is_grouped(self) -> bool:
        """Return whether all rows are partitioned by day. Adopted external data is not."""
        return _ADOPTED not in self._days()

    def has_foreign_keys(self) -> bool:
        """Return whether rows were adopted with external keys that do not determine their day."""
        return self._index().foreign_keys

    def count(self) -> int:
        """Return the number of rows."""
        row_counts = [part.rows for part in self._index().parts]
        return self.read().count() if None in row_counts else sum(row_counts)

    def parts(self) -> list[str]:
        """Return the current partition paths. The data under each path is immutable."""
        return [part.path for part in self._index().parts]

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return self._index().version

    def last_batch(self) -> int | None:
        """Return the most recently committed ``batch_id``, if any."""
        return self._index().batch_id

    def changes_since(self, version: int) -> tuple[set[str], set[str]]:
        """Return the partition paths added and removed since ``version``."""
        previous = {part.path for part in self._load(version).parts}
        current = set(self.parts())
        return current - previous, previous - current

    def read(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Read a snapshot of the current version, optionally for an inclusive date range."""
        if self.day_column is None or first_day is last_day is None:
            return self.read_days(self._days())
        start = str(first_day or date.min)
        end = str(last_day or date.max)
        df = self.read_days(
            {_ADOPTED, *[day for day in self._days() if start <= day <= end]}
        )
        return df.where(self._day(df).between(start, end))

    def read_days(self, days: Collection[str]) -> DataFrame:
        """Read the given day partitions, as returned by ``days_of``."""
        return self._scan(
            [part.path for part in self._index().parts if part.day in days]
        )

    def read_parts(self, paths: Collection[str]) -> DataFrame:
        """Read the given partition paths, adding each row's path as a ``part`` column."""
        partition_path = _row_partition_path() if paths else F.lit(None).cast("string")
        return self._scan(paths).withColumn("part", partition_path)

    def read_spanning(self, days: Collection[str], end_column: str) -> DataFrame:
        """Read partitions whose range, from their day to ``end_column``, may overlap ``days``."""

        def overlaps_days(part: _Partition) -> bool:
            end_date = date(1970, 1, 1) + timedelta(microseconds=part.marks[end_column])
            return any(part.day <= day <= str(end_date) for day in days)

        parts = self._index().parts
        return self._scan(
            [p.path for p in parts if end_column not in p.marks or overlaps_days(p)]
        )

    def read_past_mark_of(
        self, target: "Table", column: str
    ) -> tuple[DataFrame, set[str] | None]:
        """Return rows strictly after ``target``'s high-water mark, and their days if known."""
        watermark = target._mark(column)
        newer_parts = [
            part
            for part in self._index().parts
            if watermark is None
            or column not in part.marks
            or part.marks[column] > watermark
        ]
        df = self._scan([part.path for part in newer_parts]).where(
            _is_after(column, watermark)
        )
        return df, {part.day for part in newer_parts} if self.is_grouped() else None

    def is_past_mark(self, column: str) -> Column:
        """Build a filter for rows strictly after the high-water mark, or all if there is none."""
        return _is_after(column, self._mark(column))

    def days_of(self, rows: DataFrame) -> set[str]:
        """Return the day partitions that ``rows`` map to. Dates are few enough to collect."""
        days = {day for (day,) in rows.select(self._day(rows)).distinct().collect()}
        return days | ({_ADOPTED} & self._days())

    def create_if_missing(self, schema: StructType | str) -> None:
        """Create an empty table if none exists."""
        if not self.exists():
            self._publish(self._index(), to_struct_type(schema))

    def adopt(
        self, location: str, schema: StructType | str, foreign_keys: bool = True
    ) -> None:
        """Register existing Parquet data as the table's contents, without copying or modifying it.

        The first merge rewrites it into day partitions, after which the source is no longer needed.
        """
        parts = [_Partition(_ADOPTED, Folder(self.spark, location).location)]
        self._publish(
            self._index(),
            to_struct_type(schema),
            parts=parts,
            foreign_keys=foreign_keys,
        )

    def replace(
        self, rows: DataFrame, grouped: bool = False, batch_id: int | None = None
    ) -> None:
        """Overwrite the whole table, even if ``batch_id`` is already committed."""
        self._change(self._index(), rows, self._days(), batch_id, grouped)

    def replace_days(
        self,
        days: Collection[str],
        rows: DataFrame,
        batch_id: int | None = None,
        grouped: bool = False,
    ) -> None:
        """Drop the given day partitions and insert ``rows`` in a single commit."""
        if not self._holds_batch(batch_id):
            self._change(self._index(), rows, days, batch_id, grouped)

    def append(
        self, rows: DataFrame, batch_id: int | None = None, grouped: bool = False
    ) -> None:
        """Append rows without rewriting existing data."""
        if not self._holds_batch(batch_id):
            self._change(self._index(), rows, (), batch_id, grouped)

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        batch_id: int | None = None,
        days: set[str] | None = None,
    ) -> None:
        """Insert new rows and fully replace existing rows with matching keys. Keys must be unique.

        Only affected day partitions are rewritten. Other partitions are also pruned from the read
        if the caller passes the affected ``days``, or if the day column is one of the keys.
        """
        base_index = self._index()
        if not base_index.parts:
            self.append(rows, batch_id)
        elif self._holds_batch(batch_id):
            return
        elif days is None:
            with cached(rows):
                self.upsert(rows, keys, batch_id, self._days_touched_by(rows, keys))
        else:
            with scratch_scope():
                self._merge(base_index, rows, keys, {_ADOPTED, *days}, batch_id)

    def consolidate(self) -> None:
        """Compact days that appends have split across several folders. The data is unchanged."""
        folder_counts = Counter(part.day for part in self._index().parts)
        if fragmented_days := {
            day for day, count in folder_counts.items() if count > 1
        }:
            self.replace_days(fragmented_days, self.read_days(fragmented_days))

    def superseded_folders(self) -> list[str]:
        """List folders left by old versions and failed jobs, which a retention job may delete."""
        commit_dirs = [f"data/{name}" for name in self._folder.names("data")]
        all_paths = {
            part.path
            for commit_dir in commit_dirs
            for part in self._parts_of(commit_dir)
        }
        return [
            f"{self.location}/{path}" for path in sorted(all_paths - set(self.parts()))
        ]

    def _days_touched_by(self, rows: DataFrame, keys: Sequence[str]) -> set[str]:
        """Return the day partitions of the incoming rows and of the existing rows they replace."""
        if self._days() == {_ADOPTED}:
            return {_ADOPTED}
        if self.day_column in (None, *keys):
            return self.days_of(rows)
        matched_df = self.read().join(rows.select(*keys), list(keys), "left_semi")
        return self.days_of(
            rows.select(self.day_column).union(matched_df.select(self.day_column))
        )

    def _merge(
        self,
        base_index: _TableIndex,
        rows: DataFrame,
        keys: Sequence[str],
        days: set[str],
        batch_id: int | None,
    ) -> None:
        existing_df, copied = self.read_days(days), None
        is_large = (
            sum(p.rows or 0 for p in base_index.parts if p.day in days)
            >= _COPY_MIN_ROWS
        )
        if is_large and not SchemaChange.between(existing_df.schema, rows.schema):
            in_large_file = F.col("_metadata.file_size") >= _COPY_MIN_FILE_BYTES
            large_files_df, small_files_df = (
                conform_to_schema(existing_df.where(cond), rows.schema)
                for cond in (in_large_file, ~in_large_file)
            )
            copied, candidates_df = split_by_bloom_filter(large_files_df, rows, keys)
            existing_df = small_files_df.union(candidates_df)
        unmatched_df = existing_df.join(rows.select(*keys), list(keys), "left_anti")
        self._change(
            base_index,
            conform_to_schema(unmatched_df, rows.schema).union(rows),
            days,
            batch_id,
            copied=copied,
        )

    def _change(
        self,
        base_index: _TableIndex,
        rows: DataFrame,
        dropped_days: Collection[str],
        batch_id: int | None,
        grouped: bool = False,
        copied: DataFrame | None = None,
    ) -> None:
        retained_parts = [
            part for part in base_index.parts if part.day not in dropped_days
        ]
        if retained_parts and (
            schema_change := SchemaChange.between(self._schema(), rows.schema)
        ):
            log.info("Rewriting %s for %s", self.location, schema_change)
            existing_df = self._scan([part.path for part in retained_parts])
            rows, retained_parts = (
                conform_to_schema(existing_df, rows.schema).union(rows),
                [],
            )

        commit_dir = f"data/{base_index.version + 1:08d}-{uuid.uuid4().hex[:12]}"
        output_df = rows.withColumn("utc_day", self._day(rows))
        if not grouped:
            # Rebalancing coalesces small day partitions and splits skewed ones across tasks.
            output_df = output_df.hint(
                "rebalance", *(["utc_day"] if self.day_column else [])
            )
        if copied is not None:
            output_df = output_df.union(copied.withColumn("utc_day", self._day(copied)))
        with session_settings(rows.sparkSession, _WRITE_SETTINGS):
            output_df.write.partitionBy("utc_day").parquet(
                f"{self.location}/{commit_dir}"
            )
        new_parts = self._with_marks(self._parts_of(commit_dir), rows.schema)
        batch_id = base_index.batch_id if batch_id is None else batch_id
        self._publish(
            base_index, rows.schema, parts=retained_parts + new_parts, batch_id=batch_id
        )

    def _with_marks(
        self, parts: list[_Partition], schema: StructType
    ) -> list[_Partition]:
        if not parts or not self._marked:
            return parts
        max_times = F.struct(
            *[F.unix_micros(F.max(name)).alias(name) for name in self._marked]
        )
        df = self._scan([part.path for part in parts], schema)
        parts_by_path = {part.path: part for part in parts}
        with session_settings(self.spark, _SINGLE_JOB_SETTINGS):
            stats = (
                df.groupBy(_row_partition_path()).agg(F.count("*"), max_times).collect()
            )
        for path, row_count, max_values in stats:
            watermarks = {
                name: ts for name, ts in max_values.asDict().items() if ts is not None
            }
            parts_by_path[path] = replace(
                parts_by_path[path], rows=row_count, marks=watermarks
            )
        return list(parts_by_path.values())

    def _mark(self, column: str) -> int | None:
        parts = self._index().parts
        watermarks = [part.marks.get(column) for part in parts]
        if scan_paths := [part.path for part in parts if column not in part.marks]:
            watermarks.append(
                self._scan(scan_paths).agg(F.unix_micros(F.max(column))).first()[0]
            )
        return max((ts for ts in watermarks if ts is not None), default=None)

    def _scan(
        self, paths: Collection[str], schema: StructType | None = None
    ) -> DataFrame:
        schema = schema or self._schema()
        if not paths:
            return create_local_df(self.spark, [], schema)
        folders = [
            f"{self.location}/{p}" if p.startswith("data/") else p
            for p in sorted(paths)
        ]
        # Cap listing parallelism; by default Spark launches one task per folder.
        listing_conf = {
            f"{_PARTITION_DISCOVERY_PREFIX}.parallelism": str(
                self.spark.sparkContext.defaultParallelism
            )
        }
        if threshold := _PARALLEL_LISTING_THRESHOLDS.get(
            self._folder.location.partition(":")[0]
        ):
            listing_conf[f"{_PARTITION_DISCOVERY_PREFIX}.threshold"] = str(threshold)
        with session_settings(self.spark, listing_conf):
            return self.spark.read.schema(schema).parquet(*folders)

    def _publish(self, base_index: _TableIndex, schema: StructType, **changes) -> None:
        index = replace(
            base_index,
            version=base_index.version + 1,
            schema=schema.jsonValue(),
            **changes,
        )
        temp_name = f"index/{uuid.uuid4().hex}.draft"
        self._folder.publish_text(
            _index_file(index.version), json.dumps(asdict(index)), temp_name
        )
        self._known = index

    def _index(self) -> _TableIndex:
        """Find the latest index by exponential search of consecutive versions, without listing."""
        version, step = self._known.version, 1
        while step:
            if self._folder.has(_index_file(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version > self._known.version:
            self._known = self._load(version)
        return self._known

    def _load(self, version: int) -> _TableIndex:
        if not version:
            return _TableIndex()
        fields = json.loads(self._folder.read_text(_index_file(version)))
        return _TableIndex(
            parts=[_Partition(**part) for part in fields.pop("parts")], **fields
        )

    def _schema(self) -> StructType:
        if not self.exists():
            raise FileNotFoundError(f"There is no table at {self.location}")
        return StructType.fromJson(self._index().schema)

    def _holds_batch(self, batch_id: int | None) -> bool:
        last_batch_id = self._index().batch_id
        return (
            batch_id is not None
            and last_batch_id is not None
            and batch_id <= last_batch_id
        )

    def _days(self) -> set[str]:
        return {part.day for part in self._index().parts}

    def _day(self, rows: DataFrame) -> Column:
        if self.day_column is None:
            return F.lit(_UNDATED)
        is_date = isinstance(rows.schema[self.day_column].dataType, DateType)
        day = F.col(self.day_column) if is_date else utc_date(self.day_column)
        return F.coalesce(day.cast("string"), F.lit(_UNDATED))

    def _parts_of(self, commit_dir: str) -> list[_Partition]:
        names = [
            name
            for name in self._folder.names(commit_dir)
            if name.startswith("utc_day=")
        ]
        return [
            _Partition(name.removeprefix("utc_day="), f"{commit_dir}/{name}")
            for name in names
        ]


def _index_file(version: int) -> str:
    return f"index/{version:08d}.json"


def _row_partition_path() -> Column:
    """Extract ``data/<commit>/<day>`` from each row's source file path."""
    return F.substring_index(F.substring_index("_metadata.file_path", "/", -4), "/", 3)


def _is_after(column: str, watermark: int | None) -> Column:
    return (
        F.lit(True)
        if watermark is None
        else F.col(column) > F.timestamp_micros(F.lit(watermark))
    )
