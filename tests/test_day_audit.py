"""Tests for audited publishing of daily files, checked against a sequential Python reference implementation."""

from collections import Counter

import pytest

from tests.brute_force import parse_file_date, file_lines, read_file_records
from tests.odd_data import compress_day_file, table, write_tables
from tests.support import assert_rows, run_sql, sql_records
from wakeline.jobs.day_audit import PublishedDays
from wakeline.operators.cleaning import NUMERIC_FIELDS
from wakeline.plans import archive_sql, downloads
from wakeline.sources.tables import read_table
from wakeline.sources.versioned import VersionedTable

HEADER = ",".join(NUMERIC_FIELDS)


def expected_audit(files, work_dir):
    lines = [
        {"line_id": file["file_id"], **record}
        for file in files
        for record in read_file_records(file)
    ]
    clean_rows_by_file = {file["file_id"]: Counter() for file in files}
    clean_result = run_sql(
        write_tables(work_dir, daily_reports=lines), archive_sql.CLEAN_POSITIONS
    )
    for file_id, _, *fields in clean_result.fetchall():
        clean_rows_by_file[file_id][
            repr(
                [field + 0.0 if isinstance(field, float) else field for field in fields]
            )
        ] += 1
    published = {}
    for file in filter(lambda file: parse_file_date(file["file_name"]), files):
        key = (file["source_id"], parse_file_date(file["file_name"]))
        new_rows = clean_rows_by_file[file["file_id"]]
        lines = file_lines(file)
        old_file_id, old_rows = published.get(key, (None, Counter()))
        if lines and new_rows and {*NUMERIC_FIELDS} <= {*lines[0]}:
            published[key] = file["file_id"], new_rows
            entry = (
                "published",
                (new_rows - old_rows).total(),
                (old_rows - new_rows).total(),
                new_rows.total(),
                file["file_id"],
            )
        else:
            outcome = (
                "missing_columns"
                if lines and {*NUMERIC_FIELDS} - {*lines[0]}
                else "no_clean_rows"
            )
            entry = (
                outcome if lines else "unreadable",
                0,
                0,
                old_rows.total(),
                old_file_id,
            )
        yield file["file_id"], *key, *entry


def test_incremental_publish_and_rerun_match_sequential_reference(
    spark, data_dir, tmp_path
):
    files = sql_records(data_dir, "FROM day_files ORDER BY file_id")
    published_days = PublishedDays(spark, str(tmp_path / "job"))
    files_df = read_table(spark, data_dir, "day_files")
    for batch_df in (
        files_df.filter(f"file_id < {files[len(files) // 2]['file_id']}"),
        files_df,
        files_df,
    ):
        published_days.publish(batch_df)
    expected = list(expected_audit(files, tmp_path / "plain"))
    assert_rows(published_days.audit.read(), expected)
    final_counts = {entry[1:3]: (entry[7], entry[6]) for entry in expected if entry[6]}
    assert_rows(
        published_days.records.read().groupBy("file_id").count(), final_counts.values()
    )


def test_interrupted_publish_is_retried_from_previous_version(
    spark, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("crash made up for the test")

    first_file = (
        1,
        1,
        "ais-2025-01-01.csv.zst",
        compress_day_file(HEADER, "1,0,0,NaN,,", "2,1,1,,,", "2,1,1,,,"),
    )
    second_file = (
        2,
        1,
        "ais-2025-01-01.csv.zst",
        compress_day_file(HEADER, "3,1,1,,,", "2,1,1,,,", "1.0,-0.0,0,nan,,"),
    )
    published_days = PublishedDays(spark, str(tmp_path))
    published_days.publish(table(spark, "day_files", [first_file]))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(VersionedTable, "append", simulate_crash)
        published_days.publish(table(spark, "day_files", [second_file]))
    published_days.publish(table(spark, "day_files", [second_file]))
    assert_rows(
        published_days.audit.read().select("file_id", "added_rows", "removed_rows"),
        [(1, 3, 0), (2, 1, 1)],
    )
    assert_rows(published_days.records.read().select("mmsi"), [(1,), (2,), (3,)])


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert downloads.day_audit_publish(spark, empty_dir).count() == 0
