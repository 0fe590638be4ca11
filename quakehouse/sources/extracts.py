"""Extract records from each source type and report any skipped input."""

import logging

from pyspark.sql import DataFrame

from quakehouse.models.raw import RECORD_KEY, normalize, rejected
from quakehouse.operators.reuse import materialize
from quakehouse.operators.sizing import repartition_by_row_count
from quakehouse.sources import polls, snapshots
from quakehouse.sources.table import Table

log = logging.getLogger(__name__)


def extract_from_polls(raw_polls: DataFrame, error_table: Table) -> DataFrame:
    """Extract text records from valid polls. Report failed and broken polls in ``error_table``."""
    parsed = materialize(
        polls.with_records(polls.deduplicate_polls(raw_polls)).drop("response_body")
    )
    report_skipped(polls.bad_polls(parsed), error_table, "failed or broken polls")
    return polls.extract_poll_records(parsed)


def extract_from_snapshots(files: DataFrame, error_table: Table) -> DataFrame:
    """Extract text records from readable snapshots. Report unreadable ones in ``error_table``."""
    envelopes = materialize(snapshots.parse_envelopes(files))
    report_skipped(snapshots.unreadable(envelopes), error_table, "unreadable snapshots")
    return snapshots.extract_snapshot_records(envelopes)


def extract_from_archive(records: DataFrame, error_table: Table) -> DataFrame:
    """Convert valid records to typed raw rows. Write rejects, with reasons, to ``error_table``."""
    report_skipped(rejected(records), error_table, "rejected records")
    return normalize(
        repartition_by_row_count(records, RECORD_KEY, records.count()).distinct()
    )


def update_file_report(
    table: Table, processed_files: DataFrame, errors: DataFrame
) -> None:
    """Replace the rows for ``processed_files`` with ``errors``, keeping rows for other files."""
    if not table.is_empty():
        retained = table.read().join(
            processed_files.select("file_path"), "file_path", "left_anti"
        )
        errors = retained.unionByName(errors)
    table.replace(errors)


def report_skipped(skipped_rows: DataFrame, table: Table, description: str) -> int:
    """Overwrite the table with the skipped rows, warn if there are any, and return the count."""
    table.replace(skipped_rows)
    count = table.read().count()
    if count:
        log.warning("Skipped %d %s, see %s", count, description, table.location)
    return count
