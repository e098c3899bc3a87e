"""Validate each incoming daily file before it overwrites that day in the processed table, and audit the changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions import named, with_columns
from wakeline.operators.cleaning import NUMERIC_FIELDS, clean_positions
from wakeline.operators.joins import LookupTable
from wakeline.operators.sequences import CUMULATIVE_FRAME
from wakeline.schemas import CSV_FIELDS, WIRE_EVENT_SCHEMA
from wakeline.sources.day_files import read_text_blocks, parse_records
from wakeline.sources.raw_zone import parse_file_date
from wakeline.sources.scratch import Workspace
from wakeline.sources.versioned import VersionedTable, these_parts

_DELIVERY_KEY = ["file_id", "source_id", "day"]
_KEY_SCHEMA = "file_id BIGINT, source_id BIGINT, day DATE"
_TEXT_FIELDS_SCHEMA = ", ".join(
    f"{name} STRING" for name in CSV_FIELDS[CSV_FIELDS.index("vessel_name") :]
)
_RECORD_SCHEMA = (
    f"{_KEY_SCHEMA}, {WIRE_EVENT_SCHEMA}, heading DOUBLE, {_TEXT_FIELDS_SCHEMA}"
)
_AUDIT_SCHEMA = f"{_KEY_SCHEMA}, outcome STRING, added_rows BIGINT, removed_rows BIGINT, stored_rows BIGINT, stored_file_id BIGINT"

_REJECTION_REASON = f"""CASE WHEN fault IS NOT NULL THEN 'unreadable'
                    WHEN size(array_except(array{NUMERIC_FIELDS}, header)) > 0 THEN 'missing_columns' END"""


def _resolve_file_versions(blocks: DataFrame, records: DataFrame) -> DataFrame:
    """Resolve each existing or new file's ``outcome``, its day's resulting version, and its ``successor`` file."""
    validations = blocks.select(
        *_DELIVERY_KEY, *named(is_new="true", refusal=_REJECTION_REASON, rows="0L")
    )
    row_counts = records.select(
        *_DELIVERY_KEY, "is_new", *named(refusal="string(NULL)", rows="1L")
    )
    files = (
        validations.union(row_counts)
        .groupBy(*_DELIVERY_KEY, "is_new")
        .agg(*named(refusal="max(refusal)", rows="sum(rows)"))
    )
    order_by = "ORDER BY is_new, file_id"
    version = "IF(rows > 0, struct(rows, file_id), NULL)"
    return with_columns(
        files,
        outcome="coalesce(refusal, IF(rows = 0, 'no_clean_rows', 'published'))",
        stored=f"last({version}, true) OVER (PARTITION BY source_id, day {order_by} {CUMULATIVE_FRAME})",
        successor=f"lead(file_id) OVER (PARTITION BY source_id, day, rows > 0 {order_by})",
    )


def _count_row_changes(records: DataFrame) -> DataFrame:
    """Count the rows each new version adds and removes. A row counts +1 for its own file and -1 for the successor."""
    deltas = records.selectExpr(
        "stack(2, IF(is_new, file_id, NULL), 1, successor, -1) AS (file_id, vote)",
        *CSV_FIELDS,
    )
    net_changes = (
        deltas.filter("file_id IS NOT NULL")
        .groupBy("file_id", *CSV_FIELDS)
        .agg(*named(balance="sum(vote)"))
    )
    return net_changes.groupBy("file_id").agg(
        *named(
            added_rows="sum(greatest(balance, 0))",
            removed_rows="sum(greatest(-balance, 0))",
        )
    )


class PublishedDays:
    """Stores the latest valid version per source and day in ``<path>/processed``, and all outcomes in ``<path>/audit``.

    The audit table is committed last, with the same version as the records it describes. A run that is interrupted
    between the two commits is rerun from the previous version.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.records = VersionedTable(
            spark, f"{path}/processed", _RECORD_SCHEMA, part="unix_date(day)"
        )
        self.audit = VersionedTable(spark, f"{path}/audit", _AUDIT_SCHEMA)

    def publish(self, files: DataFrame) -> None:
        """Apply the daily files that aren't in the audit table yet, as if sequentially in ``file_id`` order.

        A file is rejected if it is unreadable, is missing a numeric column or has no clean rows. Otherwise its clean
        rows overwrite the data for that source and day.
        """
        with Workspace(files.sparkSession, "deliveries") as workspace:
            blocks = workspace.store(read_text_blocks(self._unseen(files)), "blocks")
            if not (
                days := {
                    day
                    for (day,) in blocks.selectExpr(self.records.part)
                    .distinct()
                    .collect()
                }
            ):
                return
            incoming = workspace.store(
                clean_positions(
                    parse_records(blocks.filter(f"{_REJECTION_REASON} IS NULL"))
                ),
                "records",
            )
            existing = self.records.read(
                these_parts(days), self.audit.latest_version() + 1
            )
            records = with_columns(existing, is_new="false").unionByName(
                with_columns(incoming, is_new="true")
            )
            file_versions = workspace.store(
                _resolve_file_versions(blocks, records), "files"
            )
            records = LookupTable.counted(
                file_versions.select("file_id", "successor"), ["file_id"]
            ).join(records)

            self.records.replace(records.filter("successor IS NULL"), these_parts(days))
            audit_entries = file_versions.filter("is_new").join(
                _count_row_changes(records), "file_id", "left"
            )
            audit_entries = with_columns(
                audit_entries,
                stored_rows="stored.rows",
                stored_file_id="stored.file_id",
            )
            count_cols = ["added_rows", "removed_rows", "stored_rows"]
            self.audit.append(
                audit_entries.fillna(0, count_cols), self.records.latest_version()
            )

    def _unseen(self, files: DataFrame) -> DataFrame:
        audited_files = LookupTable.counted(
            self.audit.read().selectExpr("file_id", "true AS seen"), ["file_id"]
        )
        files_with_day = with_columns(
            audited_files.join(files), day=parse_file_date("file_name")
        )
        return files_with_day.filter("day IS NOT NULL AND seen IS NULL").select(
            *_DELIVERY_KEY, "file_name", "file_bytes"
        )
