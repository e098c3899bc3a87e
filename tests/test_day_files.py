"""Tests for reading, auditing and landing daily files, checked against Python reference implementations."""

from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.brute_force import parse_file_date, file_lines, read_file_records, group_by
from tests.odd_data import compress_day_file, table, write_tables
from tests.support import assert_rows, run_sql, sql_records
from wakeline.jobs import landing
from wakeline.plans import (
    archive_sql,
    downloads,
    downloads_sql,
    events,
    events_sql,
    inputs_sql,
)
from wakeline.schemas import CSV_FIELDS, EVENT_FIELDS
from wakeline.sources import day_files
from wakeline.sources.tables import read_table


@pytest.fixture
def files(data_dir):
    return sql_records(data_dir, "FROM day_files ORDER BY file_id")


def filter_compressed_files(files):
    return [file for file in files if file["file_name"].endswith(".csv.zst")]


def test_csv_zstd_scan(spark, data_dir, files):
    expected = [
        (file["file_id"], *record.values())
        for file in filter_compressed_files(files)
        for record in read_file_records(file)
    ]
    assert_rows(downloads.csv_zstd_scan(spark, data_dir), expected)


def test_day_scan(spark, data_dir, files):
    requested_keys = set()
    for request in sql_records(data_dir, "FROM load_requests"):
        day = parse_file_date(
            f"ais-{request['run_date'] or str(request['run_year'] or 2024) + '-01-01'}.csv"
        )
        if day and request["run_year"] in (None, day.year):
            requested_keys.add((request["source_id"], day))
    files_by_key = group_by(
        filter(file_lines, files),
        lambda file: (file["source_id"], parse_file_date(file["file_name"])),
    )
    expected = []
    for source_id, day in requested_keys & files_by_key.keys():
        file = (
            filter_compressed_files(files_by_key[source_id, day])
            or files_by_key[source_id, day]
        )[-1]
        expected += [
            (source_id, day.year, day, file["file_id"], *list(record.values())[:7])
            for record in read_file_records(file)
        ]
    assert_rows(downloads.day_scan(spark, data_dir), expected)


def test_raw_file_audit(spark, data_dir, files):
    requested_ids = run_sql(
        data_dir, "SELECT file_id FROM load_requests WHERE file_id IS NOT NULL"
    ).fetchall()
    expected = {
        file_id: (file_id, None, "missing", None, None, False)
        for (file_id,) in requested_ids
    }
    for file in files:
        size_bytes = len(file["file_bytes"])
        status = (
            "empty"
            if not size_bytes
            else "ok" if filter_compressed_files([file]) else "bad_format"
        )
        size_mib = float(
            (Decimal(size_bytes) / 2**20).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )
        expected[file["file_id"]] = (
            file["file_id"],
            file["file_name"],
            status,
            size_bytes,
            size_mib,
            bool(file_lines(file)),
        )
    assert_rows(downloads.raw_file_audit(spark, data_dir), expected.values())


def test_header_drift(spark, data_dir, files):
    expected = []
    for file in filter(file_lines, files):
        header, *records = file_lines(file)
        column_indices = [header.index(name) for name in CSV_FIELDS if name in header]
        missing_columns = ",".join(name for name in CSV_FIELDS if name not in header)
        extra_columns = ",".join(name for name in header if name not in CSV_FIELDS)
        ragged_count = sum(len(record) != len(header) for record in records)
        expected.append(
            (
                file["file_id"],
                missing_columns,
                extra_columns,
                column_indices != sorted(column_indices),
                len(records),
                ragged_count,
            )
        )
    assert_rows(downloads.csv_header_drift(spark, data_dir), expected)


def test_backfill_plan(spark, data_dir, files):
    expected = []
    for source_id, source_files in group_by(
        [f for f in files if parse_file_date(f["file_name"])],
        lambda file: file["source_id"],
    ).items():
        files_by_day = dict(
            group_by(source_files, lambda file: parse_file_date(file["file_name"]))
        )
        for day in (
            min(files_by_day) + timedelta(n)
            for n in range((max(files_by_day) - min(files_by_day)).days + 1)
        ):
            if not any(map(file_lines, files_by_day.get(day, []))):
                expected.append(
                    (
                        source_id,
                        day,
                        day.year,
                        f"ais-{day}.csv.zst",
                        "unreadable" if day in files_by_day else "absent",
                    )
                )
    assert_rows(downloads.backfill_plan(spark, data_dir), expected)


def test_history_ingest_preserves_raw_bytes_and_cleans_readable_files(
    spark, data_dir, files, tmp_path
):
    final_requests_sql = f"FROM ({downloads_sql.RAW_DAY_LANDING}) JOIN load_requests USING (request_id, source_id) WHERE is_final"
    files_by_id = {file["file_id"]: file for file in files}
    landed_requests = sql_records(data_dir, final_requests_sql)
    result = landing.ingest_history(
        *(read_table(spark, data_dir, name) for name in ("load_requests", "day_files")),
        str(tmp_path),
    )

    zones_dir = tmp_path / "zones"
    assert {
        path: path.read_bytes() for path in zones_dir.rglob("*") if path.is_file()
    } == {
        zones_dir
        / str(request["source_id"])
        / request["path"]: files_by_id[request["file_id"]]["file_bytes"]
        for request in landed_requests
    }
    unreadable_keys = [
        (request["source_id"], request["day"])
        for request in landed_requests
        if not file_lines(files_by_id[request["file_id"]])
    ]
    assert_rows(result.unreadable.select("source_id", "day"), unreadable_keys)
    records = [
        {"line_id": request["source_id"], "file_date": request["day"], **record}
        for request in landed_requests
        for record in read_file_records(files_by_id[request["file_id"]])
    ]
    expected = run_sql(
        write_tables(tmp_path / "plain", daily_reports=records),
        archive_sql.PARQUET_OVERWRITE,
    ).fetchall()
    assert_rows(result.cleaning.table, expected)
    assert result.cleaning.counts["clean_rows"] == len(expected)


def test_replay_writes_every_event_to_valid_table(spark, data_dir, files, tmp_path):
    records = [
        record
        for file in filter_compressed_files(files)
        for record in read_file_records(file)
    ]
    timestamp_expr = inputs_sql.time("base_date_time")
    expected_sql = f"SELECT * REPLACE ({timestamp_expr} AS base_date_time) FROM ({events_sql.SKIP_EMPTY_POSITIONS})"
    valid_df = events.replay_to_valid_table(spark, data_dir)
    assert_rows(
        valid_df.select(*EVENT_FIELDS),
        run_sql(write_tables(tmp_path, daily_reports=records), expected_sql).fetchall(),
    )
    assert (
        valid_df.filter("topic = 'ais-events'")
        .select("partition", "offset")
        .dropna()
        .distinct()
        .count()
        == valid_df.count()
    )


def test_landing_applies_if_exists_policy_across_runs(spark, tmp_path):
    def land_file(content, if_exists):
        download_path.write_bytes(content)
        result = landing.land_day(
            spark, str(download_path), str(tmp_path / "zones"), if_exists=if_exists
        ).first()
        assert result.day == date(2024, 1, 1)
        return (
            result.outcome,
            (tmp_path / "zones/0/raw/2024/ais-2024-01-01.csv.zst").read_bytes(),
        )

    download_path = tmp_path / "download.csv.zst"
    assert land_file(b"first", "fail") == ("landed", b"first")
    assert land_file(b"second", "fail") == ("failed", b"first")
    assert land_file(b"second", "skip") == ("skipped", b"first")
    assert land_file(b"", "overwrite") == ("empty", b"first")
    assert land_file(b"second", "overwrite") == ("replaced", b"second")


@pytest.mark.parametrize("held_bytes", [day_files.HELD_BYTES, 10])
def test_multi_block_file_read_is_all_or_nothing(spark, monkeypatch, held_bytes):
    monkeypatch.setattr(day_files, "HELD_BYTES", held_bytes)
    content = compress_day_file(
        "mmsi,vessel_name",
        *(f"{i},{'丸' * (i % 200)}" for i in range(12_000)),
        end="\r\n",
    )
    files_df = table(
        spark,
        "day_files",
        [(1, 1, "whole.csv.zst", content), (2, 1, "cut.csv.zst", content[:-1])],
    )
    expected = [(1, str(i), "丸" * (i % 200) or None) for i in range(12_000)]
    assert_rows(
        day_files.read_records(files_df.drop("source_id"), ["mmsi", "vessel_name"]),
        expected,
    )
    assert_rows(
        day_files.read_records(
            files_df.drop("source_id"), ["mmsi", "vessel_name"], 10_000
        ),
        expected[:10_000],
    )
    assert_rows(
        day_files.read_text_blocks(files_df)
        .filter("fault IS NOT NULL")
        .select("file_id"),
        [(2,)],
    )
