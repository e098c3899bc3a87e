"""Tests for batch CSV cleaning, type inference, daily partition loads and compaction."""

import random
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_data import compress_day_file, numbered, report, table
from tests.support import assert_rows, collect_sorted_rows, settings
from wakeline.jobs.clean import clean_archive
from wakeline.jobs.compaction import compact_valid_table
from wakeline.jobs.day_load import DayExistsError, load_day, load_days
from wakeline.operators.cleaning import clean_positions
from wakeline.operators.explore import REPLAY_ROWS, head_rows
from wakeline.quality.reports import infer_schema
from wakeline.sources.csv_archive import CSV_OPTIONS, read_archive
from wakeline.sources.tables import read_table, replace_table
from wakeline.streaming.files import read_cleaned, start_file_cleaning

SHORT_HEADER = "mmsi,latitude,longitude,vessel_name"
SHORT_SCHEMA = "mmsi STRING, latitude STRING, longitude STRING, vessel_name STRING"


def write_day_file(root, day, *lines, suffix=".csv"):
    path = root / day[:4] / f"ais-{day}{suffix}"
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        compress_day_file(*lines)
        if suffix.endswith(".zst")
        else "".join(f"{line}\n" for line in lines).encode()
    )


@pytest.fixture
def raw(tmp_path):
    root = tmp_path / "raw [1]"
    write_day_file(root, "2023-12-31", SHORT_HEADER, "9,9,9,stray")
    write_day_file(
        root,
        "2024-01-01",
        SHORT_HEADER,
        '1.0,90,-180," A, ""B"" \\"',
        "2,90.1,0,off",
        ",1,1,no id",
    )
    write_day_file(
        root, "2024-01-01", SHORT_HEADER, "8,8,8,second copy", suffix=".csv.zst"
    )
    write_day_file(root, "2024-01-02")
    write_day_file(
        root, "2025-01-01", "longitude,latitude,mmsi", "120,10,3", suffix=".csv.zst"
    )
    return root


def test_cleaning_resolves_columns_by_name_and_reads_each_day_once(
    spark, raw, tmp_path
):
    for _ in range(2):
        result = clean_archive(spark, str(raw), str(tmp_path / "processed"))
    assert_rows(
        result.table.select("mmsi", "longitude", "latitude", "sog", "vessel_name"),
        [(1, -180.0, 90.0, None, ' A, "B" \\'), (3, 120.0, 10.0, None, None)],
    )
    assert result.input_schema.names == [
        "line_id",
        "file_date",
        *SHORT_HEADER.split(","),
    ]
    assert [
        result.counts[name] for name in ("input_rows", "clean_rows", "removed_rows")
    ] == [4, 2, 2]
    assert_rows(clean_positions(result.table), result.table)


def test_partitioned_cleaning_matches_unpartitioned_and_overwrites_all_partitions(
    spark, raw, tmp_path
):
    output_path = tmp_path / "by day"
    partitioned = clean_archive(spark, str(raw), str(output_path), by_day=True)
    unpartitioned = clean_archive(spark, str(raw), str(tmp_path / "flat"))
    assert_rows(partitioned.table, unpartitioned.table)
    assert partitioned.counts == unpartitioned.counts
    assert sorted(partition.name for partition in output_path.glob("file_date=*")) == [
        "file_date=2024-01-01",
        "file_date=2025-01-01",
    ]
    clean_archive(spark, str(raw), str(output_path), [2025], by_day=True)
    assert_rows(
        spark.read.parquet(str(output_path)).select("mmsi", "file_date"),
        [(3, date(2025, 1, 1))],
    )


def test_read_archive_raises_only_when_all_requested_years_are_missing(spark, raw):
    assert read_archive(spark, str(raw), [2023, 2030]).count() == 1
    with pytest.raises(FileNotFoundError):
        read_archive(spark, str(raw), [2030])


def test_invalid_zstd_file_is_rejected_before_overwriting_processed_table(
    spark, raw, tmp_path
):
    output_path = str(tmp_path / "processed")
    clean_archive(spark, str(raw), output_path)
    (raw / "2025" / "ais-2025-01-02.csv.zst").write_text(
        "made up for the test, and not compressed"
    )
    with pytest.raises(ValueError, match="not Zstandard"):
        clean_archive(spark, str(raw), output_path)
    assert spark.read.parquet(output_path).count() == 2


def test_truncated_file_among_valid_files_leaves_processed_table_readable(
    spark, raw, tmp_path
):
    output_path = str(tmp_path / "processed")
    rng = random.Random(1)
    clean_archive(spark, str(raw), output_path)
    content = compress_day_file(
        SHORT_HEADER, *(f"{i},1,1,{rng.randbytes(50).hex()}" for i in range(20_000))
    )
    for day in range(2, 12):
        write_day_file(
            raw, f"2025-01-{day:02}", SHORT_HEADER, "4,4,4,whole", suffix=".csv.zst"
        )
    # Deliberately truncate the file well past its header.
    (raw / "2025" / "ais-2025-01-12.csv.zst").write_bytes(content[:-1000])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        clean_archive(spark, str(raw), output_path)
    assert spark.read.parquet(output_path).count() == 2


def test_failed_validation_preserves_existing_table(spark, tmp_path):
    def fail_validation(df):
        raise ValueError(f"{df.count()} rows are too few")

    replace_table(spark.range(5), str(tmp_path))
    with pytest.raises(ValueError, match="2 rows"):
        replace_table(spark.range(2), str(tmp_path), check=fail_validation)
    assert spark.read.parquet(str(tmp_path)).count() == 5


@pytest.mark.parametrize("suffix", [".csv", ".csv.zst"])
def test_reads_long_headers_and_headers_after_blank_lines(spark, tmp_path, suffix):
    long_name = "x" * 9000
    write_day_file(
        tmp_path, "2024-01-01", *[""] * 9000, "mmsi,sog", "1,2", suffix=suffix
    )
    write_day_file(
        tmp_path, "2024-01-02", f"{long_name},mmsi,sog", ",3,4", suffix=suffix
    )
    write_day_file(
        tmp_path, "2024-01-03", f"{long_name},sog,mmsi", ",6,5", suffix=suffix
    )
    assert_rows(
        read_archive(spark, str(tmp_path)).select("mmsi", "sog"), ["12", "34", "56"]
    )


def test_reading_simple_headers_triggers_no_spark_job(spark, raw):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "opening")
    try:
        raw_df = read_archive(spark, str(raw))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert raw_df.count() == 5
    assert raw_df.dtypes == [(name, "string") for name in SHORT_HEADER.split(",")]
    assert not sc.statusTracker().getJobIdsForGroup("opening")


# Synthetic headers: plain, quoted, with padded or unusual names, and preceded by a byte order mark or blank lines.
@pytest.mark.parametrize(
    "header",
    ["A,select,1", "a", '"a,b",c', "a, b,c", "é,b.c,d", "\ufeffa,b,c", "\n  \na,b,c\r"],
)
@pytest.mark.parametrize("multiline", [False, True])
def test_read_archive_matches_spark_csv_reader_for_header_variants(
    spark, tmp_path, header, multiline
):
    write_day_file(
        tmp_path, "2024-01-01", header, "1,2,3", "1,2,3", ",,", "", '"",4', "5,6,7,8"
    )
    write_day_file(tmp_path, "2024-01-02", header)
    expected_df = spark.read.options(**CSV_OPTIONS, multiLine=multiline).csv(
        str(tmp_path / "2024")
    )
    actual_df = read_archive(spark, str(tmp_path), multiline=multiline)
    assert actual_df.schema == expected_df.schema
    assert_rows(actual_df, expected_df)


@pytest.mark.parametrize("header", ["a,,c", "a,A,c"])
def test_read_fails_on_blank_or_duplicate_column_names(spark, tmp_path, header):
    write_day_file(tmp_path, "2024-01-01", header, "1,2,3")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_archive(spark, str(tmp_path)).collect()


def test_file_stream_deduplicates_daily_files_like_batch_job(spark, tmp_path):
    def run_stream():
        start_file_cleaning(
            spark, str(raw_dir), str(tmp_path / "job"), SHORT_SCHEMA, files_per_batch=1
        ).wait()
        return read_cleaned(spark, str(tmp_path / "job"))

    raw_dir = tmp_path / "raw zone"
    write_day_file(
        raw_dir, "2025-01-01", SHORT_HEADER, "1,1,1,compressed twin", suffix=".csv.zst"
    )
    write_day_file(raw_dir, "2025-01-01", SHORT_HEADER, "1,1,1,plain twin")
    write_day_file(
        raw_dir, "2025-01-02", SHORT_HEADER, "2,1,1,compressed", suffix=".csv.zst"
    )
    batch_df = clean_archive(spark, str(raw_dir), str(tmp_path / "processed")).table
    assert_rows(run_stream(), batch_df)
    write_day_file(raw_dir, "2025-01-02", SHORT_HEADER, "2,1,1,unpacked later")
    assert_rows(run_stream(), batch_df)


def test_cleaning_rejects_raw_zone_as_output(spark, raw):
    with pytest.raises(ValueError, match="folder of its own"):
        clean_archive(spark, str(raw), str(raw))


def test_line_ids_increase_across_days_and_file_splits(spark, tmp_path):
    write_day_file(
        tmp_path,
        "2024-01-01",
        SHORT_HEADER,
        *(f"{i},1,1,{'x' * 1000}" for i in range(3000)),
    )
    write_day_file(tmp_path, "2024-01-02", SHORT_HEADER, "3000,1,1,y")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        rows = (
            read_archive(spark, str(tmp_path), numbered=True)
            .select("line_id", "file_date", "mmsi")
            .collect()
        )
    assert [int(row.mmsi) for row in sorted(rows)] == list(range(3001))
    assert max(rows).file_date == date(2024, 1, 2)


def test_type_inference_selects_narrowest_compatible_type(spark):
    timestamp = "2025-01-01 00:00:00"
    columns = {
        "int": ["-2147483648", "+7", ""],
        "bigint": ["1", "2147483648", None],
        "double": ["1", " 2", str(2**63)],
        "timestamp": [timestamp, None, timestamp],
        "string_word": ["1", "NaN", "NA"],
        "string_mixed": ["1", timestamp, None],
        "string_empty": [None, "", None],
    }
    df = spark.createDataFrame(
        zip(*columns.values()), ", ".join(f"`{name}` STRING" for name in columns)
    )
    expected = [
        (i, name, name.split("_")[0], sum(map(bool, values)))
        for i, (name, values) in enumerate(columns.items(), 1)
    ]
    assert_rows(infer_schema(df, list(columns)), expected)


# Synthetic values, including malformed numbers and timestamps.
@pytest.mark.parametrize(
    "data_type, texts",
    [
        ("int", ["0", "-7", "+2147483647", "0000000000001"]),
        ("bigint", ["-2147483649", str(2**63 - 1)]),
        (
            "double",
            [
                "1.",
                ".5",
                "1e3",
                " 7",
                "7\n",
                "NaN",
                "nan",
                "Infinity",
                "iNF",
                "-inf",
                "\tNaN ",
            ],
        ),
        ("timestamp", ["2024-02-29 23:59:59", "0001-01-01 00:00:00"]),
        (
            "string",
            [
                "A",
                "e5",
                "NA",
                "Infinite",
                "İnf",
                "７",
                "丸",
                " ",
                ".",
                "1.2.3",
                "1d",
                "+NaN",
            ],
        ),
        (
            "string",
            [
                ":",
                "1:2",
                "N:",
                "2025-01-01",
                "2025-02-29 00:00:00",
                "2025-01-01 00:00:00.5",
            ],
        ),
    ],
)
def test_inferred_type_is_unaffected_by_blanks_and_duplicates(spark, data_type, texts):
    columns = [f"column_{i}" for i in range(len(texts))]
    rows = [texts, texts, [None] * len(texts), [""] * len(texts)]
    df = spark.createDataFrame(rows, ", ".join(f"{name} STRING" for name in columns))
    assert_rows(
        infer_schema(df, columns),
        [(i, name, data_type, 2) for i, name in enumerate(columns, 1)],
    )


def test_cleaning_can_infer_remaining_column_types(spark, tmp_path):
    write_day_file(
        tmp_path / "raw",
        "2024-01-01",
        "mmsi,longitude,latitude,base_date_time,cargo",
        "1,2,3,2024-01-01 00:10:03,70",
    )
    result = clean_archive(
        spark, str(tmp_path / "raw"), str(tmp_path / "processed"), infer_types=True
    )
    assert_rows(
        result.table.select("base_date_time", "cargo"),
        [(datetime(2024, 1, 1, 0, 10, 3), 70)],
    )


def test_file_stream_cleans_each_file_once_and_rejects_reordered_columns(
    spark, tmp_path
):
    def run_stream():
        start_file_cleaning(
            spark, str(tmp_path / "raw"), str(tmp_path / "job"), SHORT_SCHEMA
        ).wait()
        return read_cleaned(spark, str(tmp_path / "job")).select("mmsi", "vessel_name")

    write_day_file(tmp_path / "raw", "2025-01-01", SHORT_HEADER, "1,1,1,a", "2,91,1,b")
    assert_rows(run_stream(), [(1, "a")])
    write_day_file(tmp_path / "raw", "2023-01-01", SHORT_HEADER, "3,1,1,c")
    assert_rows(run_stream(), [(1, "a"), (3, "c")])
    write_day_file(
        tmp_path / "raw", "2025-01-02", "mmsi,longitude,latitude,vessel_name", "4,1,2,d"
    )
    with pytest.raises(StreamingQueryException):
        run_stream()


def test_reloading_a_day_preserves_other_partitions(spark, tmp_path):
    def create_reports_df(*reports):
        return table(spark, "daily_reports", numbered(list(reports)))

    def read_stored_rows():
        return [
            (file_date.day, mmsi)
            for file_date, mmsi in collect_sorted_rows(
                spark.read.parquet(path).select("file_date", "mmsi")
            )
        ]

    path = str(tmp_path / "days")
    day = date(2025, 1, 2)
    load_days(
        create_reports_df(
            report(1, 0, 0, 0), report(2, 86400, 0, 0), report(3, 86400, 0, 0)
        ),
        path,
    )
    corrected_df = create_reports_df(report(4, 86400, 0, 0))
    with pytest.raises(DayExistsError):
        load_day(corrected_df, path, day, "fail")
    assert load_day(corrected_df, path, day, "skip") == "skipped"
    assert read_stored_rows() == [(1, "1"), (2, "2"), (2, "3")]
    assert load_day(corrected_df, path, day, "overwrite") == "replaced"
    assert load_day(corrected_df, path, date(2025, 1, 3), "fail") == "loaded"
    assert read_stored_rows() == [(1, "1"), (2, "4"), (3, "4")]
    assert load_day(create_reports_df(), path, day) == "replaced"
    assert read_stored_rows() == [(1, "1"), (3, "4")]


def test_head_rows_at_replay_size(spark):
    lines_df = spark.range(12_000, 0, -1).selectExpr(
        "id AS line_id", "date_from_unix_date(int(id > 11990)) AS file_date"
    )
    head_df = head_rows(lines_df, REPLAY_ROWS).select("line_id", "row_no")
    assert_rows(
        head_df,
        [(i, i) for i in range(1, REPLAY_ROWS + 1)]
        + [(11_990 + i, i) for i in range(1, 11)],
    )


def test_compaction_limits_file_count_and_is_idempotent(spark, odd_dir, tmp_path):
    valid_df = read_table(spark, odd_dir, "stored_events").repartition(20)
    output_path = tmp_path / "compact"
    for _ in range(2):
        compacted_df = compact_valid_table(
            valid_df, str(output_path), rows_per_file=300
        )
    assert_rows(compacted_df.drop("event_day"), valid_df)
    for day, row_count in compacted_df.groupBy("event_day").count().collect():
        assert len(list(output_path.glob(f"event_day={day}/*.parquet"))) == -(
            -row_count // 300
        )
    assert_rows(
        compact_valid_table(compacted_df, str(tmp_path / "again")), compacted_df
    )
    with pytest.raises(ValueError, match="also the input"):
        compact_valid_table(compacted_df, str(output_path))


def test_compaction_only_overwrites_previous_compaction_output(
    spark, odd_dir, tmp_path
):
    (tmp_path / "_spark_metadata").mkdir()
    with pytest.raises(ValueError, match="folder of its own"):
        compact_valid_table(read_table(spark, odd_dir, "stored_events"), str(tmp_path))
