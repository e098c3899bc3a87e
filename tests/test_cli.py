"""End-to-end tests that chain every CLI subcommand into typical user workflows."""

import shlex

import pytest

from tests.odd_data import HEADER, compress_day_file, numbered, report, write_tables
from tests.support import physical_plan, collect_sorted_rows, settings
from wakeline.cli import main
from wakeline.cli.queries import QUERIES
from wakeline.cli.streams import LIVE_JOBS
from wakeline.session import DEFAULT_SPARK_CONF
from wakeline.sources.versioned import read_any_table

# Synthetic data: two valid reports and one with an out-of-range latitude.
DAY_FILE_BYTES = compress_day_file(
    HEADER,
    "7,2025-01-02 00:00:00,1,1,5,90,,Alpha,,,70,,,,,,",
    "7,2025-01-02 00:10:00,1.01,1,5,90,,Beta,,,70,,,,,,",
    "8,2025-01-02 00:00:00,1,91,5,90,,,,,,,,,,,",
)


@pytest.fixture
def run(spark, tmp_path, odd_dir, capsys):
    """Yield a CLI runner that expands ~ to tmp_path and @ to the edge-case data directory, and returns stdout."""

    def run_command(command, status=0):
        assert (
            main(shlex.split(command.replace("~", str(tmp_path)).replace("@", odd_dir)))
            == status
        )
        return capsys.readouterr().out

    (tmp_path / "day.csv.zst").write_bytes(DAY_FILE_BYTES)
    with settings(spark, DEFAULT_SPARK_CONF):
        yield run_command


@pytest.fixture
def read(spark, tmp_path):
    return lambda table_name, *columns: collect_sorted_rows(
        read_any_table(spark, str(tmp_path / table_name)).select(*columns)
    )


def test_audit(run, tmp_path):
    (tmp_path / "empty.txt").touch()
    assert "ok, 0.00 MiB, readable" in run("audit ~/day.csv.zst")
    findings = run("audit ~/absent.csv.zst ~/empty.txt", status=1).splitlines()
    assert [line.split()[1] for line in findings] == ["missing,", "empty,"]


def test_download_to_analysis_pipeline(run, read):
    assert (
        run("land ~/day.csv.zst --zones ~/zones --date 2025-01-02")
        == "landed raw/2025/ais-2025-01-02.csv.zst\n"
    )
    assert "bad_config" in run(
        "land ~/day.csv.zst --zones ~/zones --year 2024 --date 2025-01-02", status=1
    )
    input_arg = "--input ~/zones/0/raw"
    run(f"clean {input_arg} --output ~/processed --years 2025")
    run(f"clean-stream {input_arg} --root ~/incremental --batch-size 1")
    assert read("processed", "*") == [
        row[:-1] for row in read("incremental/table", "*")
    ]
    assert read("processed", "mmsi", "vessel_name") == [(7, "Alpha"), (7, "Beta")]
    run(f"quarantine {input_arg} --output ~/quarantine")
    assert read("quarantine", "mmsi", "reasons") == [("8", "bad_coordinates")]
    assert "Beta" in run(f"registry {input_arg} --table ~/registry")
    run(f"fixes {input_arg} --output ~/fixes")
    run(f"merge-reports {input_arg} --table ~/merged")
    assert (
        read("merged", "mmsi", "longitude")
        == read("fixes", "mmsi", "longitude")
        == [(7, 1.0), (7, 1.01)]
    )
    run("sketches --fixes ~/fixes --output ~/sketches")
    run("estimate --sketches ~/sketches --output ~/estimates")
    assert read("estimates", "cell_x", "fixes", "vessels_week") == [(1, 2, 1)]
    assert run("superseded --table ~/merged") == ""
    run(f"import-archive {input_arg} --data ~/data")
    run("query track_legs --data ~/data --output ~/legs")
    assert read("legs", "seconds", "continuous") == [(600, True)]


def test_csv_to_port_calls_and_model_scoring_via_stored_fixes(
    run, read, spark, tmp_path
):
    reports = numbered(
        [report(7, second, 1, 1, sog=0, nav_status=5) for second in range(0, 7200, 600)]
    )
    (tmp_path / "raw/2025").mkdir(parents=True)
    lines = [
        ",".join(record.get(field, "") for field in HEADER.split(","))
        for record in reports
    ]
    (tmp_path / "raw/2025/ais-2025-01-01.csv").write_text("\n".join([HEADER, *lines]))
    ports = [(1, "Harbour", 1.0, 1.0, 2.0)]
    write_tables(tmp_path / "only_ports", ports=ports)
    write_tables(tmp_path / "all", ports=ports, daily_reports=reports)

    run("clean --input ~/raw --output ~/processed")
    run("fixes --input ~/processed --format parquet --output ~/fixes")
    run("query port_calls --data ~/only_ports --fixes ~/fixes --output ~/calls")
    run("query port_calls --data ~/all --output ~/direct")
    assert read("calls", "*") == read("direct", "*") != []
    plan = physical_plan(
        QUERIES["port_calls"](
            spark, str(tmp_path / "only_ports"), str(tmp_path / "fixes")
        )
    )
    assert "RLIKE" not in plan

    run(
        "query fishing_activity_classifier --data ~/all --model-dir ~/model --output ~/trained"
    )
    run("score fishing --model-dir ~/model --fixes ~/fixes --output ~/scored")
    assert read("scored", "base_date_time", "probability") == read(
        "trained", "base_date_time", "probability"
    )


def test_download_to_sql_pipeline_via_topic(run, read):
    assert run("load-day ~/day.csv.zst --table ~/days --date 2025-01-02") == "loaded\n"
    run(
        "load-day ~/day.csv.zst --table ~/days --date 2025-01-02 --if-exists fail",
        status=1,
    )
    run("replay ~/day.csv.zst --broker ~/topic --max-records 1")
    run("publish --input ~/days --format parquet --broker ~/topic")
    run("ingest --broker ~/topic --root ~/ingest --start earliest")
    run("compact --table ~/ingest/valid/table --output ~/compact")
    run(
        "sql 'SELECT mmsi, count(*) AS n FROM ais GROUP BY mmsi' --table ~/compact --output ~/counts"
    )
    assert read("counts", "mmsi", "n") == [(7, 3), (8, 1)]
    assert run("latest --table ~/ingest/valid/table --count 2").count("ais-events") == 2
    run("repair --ingest-root ~/ingest --root ~/repair")
    assert read("repair/table", "offset") == []
    run("merge-messages --input ~/topic --table ~/merged")
    assert read("merged", "mmsi", "in_stream") == [(7, True)] * 2


def test_history_and_feed(run, read):
    assert "not complete Zstandard data" in run("history --data @ --root ~/history")
    run(
        "feed --frames @/feed_frames.parquet --broker ~/topic --root ~/feed --box 4 4 6 6"
    )
    run(
        "ingest --broker ~/topic --root ~/ingest --start '{\"0\": 0}' --policy null_only"
    )
    assert read("ingest/valid/table", "mmsi") == [(6,), (6,)]


@pytest.mark.parametrize(
    "command",
    [
        *(f"live {job}" for job in LIVE_JOBS),
        "enrich --registry ~/registry",
        "geofence --zones @/sea_zones.parquet",
        "match --frames @/feed_frames.parquet",
    ],
)
def test_live_jobs(run, read, command):
    run(f"{command} --broker @/topic_messages.parquet --start earliest --root ~/job")
    assert read("job/table", "*")


def test_lists_every_query_with_description(run):
    descriptions = dict(line.split(maxsplit=1) for line in run("queries").splitlines())
    assert descriptions.keys() == QUERIES.keys()
    assert all(description.endswith(".") for description in descriptions.values())
