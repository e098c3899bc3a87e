"""Physical plans scale to large, skewed input: one scan, few shuffles, and no window partitioned by vessel alone."""

import re

import pytest

from tests.support import physical_plan
from wakeline.analytics.turnaround import compute_port_turnaround
from wakeline.cli.queries import QUERIES
from wakeline.jobs.fixes import write_fixes
from wakeline.operators import joins, spatial
from wakeline.plans.inputs import read_ports, read_reports
from wakeline.sources import scratch


def get_query_plan(spark, data_dir, name):
    return physical_plan(QUERIES[name](spark, data_dir))


@pytest.fixture
def executed(spark, odd_dir, monkeypatch):
    """Provide a function that runs a query and returns the executed plans for its scratch tables and its result.

    Reused exchanges appear only once.
    """
    plans, original_store = [], scratch._store

    def capture_plan(df):
        df.collect()
        plans.append(
            re.sub(
                r"ReusedExchange.*",
                "",
                physical_plan(df).partition("== Initial Plan ==")[0],
            )
        )
        return df

    def run_query(query):
        capture_plan((query if callable(query) else QUERIES[query])(spark, odd_dir))
        return "\n".join(plans)

    monkeypatch.setattr(
        scratch, "_store", lambda df, path: original_store(capture_plan(df), path)
    )
    return run_query


@pytest.fixture(scope="module")
def turnaround(spark, odd_dir, tmp_path_factory):
    """Return a query function that computes the turnaround report from stored fixes."""
    fixes = write_fixes(
        read_reports(spark, odd_dir), str(tmp_path_factory.mktemp("fixes"))
    )
    return lambda spark, data_dir: compute_port_turnaround(
        fixes, read_ports(spark, data_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "clean_positions",
        "encode_event_json",
        "route_valid",
        "route_rejected",
        "feed_normalize",
    ],
)
def test_row_level_queries_avoid_shuffles_python_udfs_and_repeated_parsing(
    spark, odd_dir, name
):
    plan = get_query_plan(spark, odd_dir, name)
    assert not re.search("Exchange|Python|Arrow", plan)
    assert plan.count("from_json(") <= 1


@pytest.mark.parametrize(
    "name",
    [
        "track_legs",
        "track_segments",
        "track_resample",
        "vessel_daily_summary",
        "vessel_stops",
        "vessel_identity_history",
        "position_spikes",
        "reporting_gaps",
        "shared_id_detection",
        "port_calls",
        "zone_visits",
    ],
)
def test_track_queries_scan_once_and_partition_windows_by_block(executed, name):
    plan = executed(name)
    assert len(re.findall(r"FileScan parquet \[line_id", plan)) == 1
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|Python|Arrow", plan
    )
    windows = re.findall(r"windowspecdefinition\((.*?) ASC", plan)
    assert windows and all("block#" in window for window in windows)


def test_cross_block_legs_shuffle_only_boundary_rows(executed):
    plan = executed("track_legs")
    assert plan.count("Exchange hashpartitioning") == 3
    assert re.search(
        r"Exchange hashpartitioning.*\n(.*Project.*\n)*.*Filter .* OR ", plan
    )


def test_running_total_shuffles_one_row_per_block(executed):
    numbering_plan = executed("track_segments").rpartition("== Physical Plan ==")[2]
    shuffle_inputs = re.findall(r"Exchange hashpartitioning.*\n(.*)", numbering_plan)
    assert shuffle_inputs and all("HashAggregate" in node for node in shuffle_inputs)


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_LIMIT_BYTES, 0])
@pytest.mark.parametrize("wide_nm", [spatial.WIDE_PORT_NM, 0])
def test_port_calls_and_stops_share_scan_and_shuffle(
    executed, turnaround, monkeypatch, wide_nm, broadcast_bytes
):
    monkeypatch.setattr(spatial, "WIDE_PORT_NM", wide_nm)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_bytes)
    plan = executed(turnaround)
    assert len(re.findall(r"FileScan parquet \[mmsi\S*,day#", plan)) == 1
    assert (
        len(re.findall(r"Exchange hashpartitioning\(mmsi#\w+, block#", plan)) == 3
    ), "one of fixes, two of seams"


def test_turnaround_counts_and_medians_use_single_pass_over_port_calls(
    executed, turnaround
):
    plan = executed(turnaround)
    assert not re.search(r"(FileScan|Join) .*vessel_group#", plan)
    report_plan = plan.rpartition("== Physical Plan ==")[2]
    assert report_plan.count("Exchange hashpartitioning(mmsi#") == 1


def test_decompressed_text_is_not_shuffled(executed):
    assert "Exchange" not in executed("csv_zstd_scan")


def test_day_scan_does_not_shuffle_file_contents(executed):
    plan = executed("day_scan")
    assert "Window" not in plan
    assert all(
        "Aggregate" in node
        for node in re.findall(r"Exchange hashpartitioning.*\n(.*)", plan)
    )
    assert plan.rindex("ArrowEvalPython") < plan.index(
        "BroadcastHashJoin"
    ), "only wanted files are opened"


def test_scans_prune_columns_and_push_down_date_filters(spark, odd_dir):
    assert "vessel_name" not in get_query_plan(spark, odd_dir, "track_legs")
    assert "GreaterThanOrEqual(file_date,2024-01-01)" in get_query_plan(
        spark, odd_dir, "cleaning_report"
    )


def test_top_n_queries_apply_limit_before_shuffle(spark, odd_dir):
    assert "TakeOrderedAndProject" in get_query_plan(spark, odd_dir, "latest_events")
    assert re.search(
        "WindowGroupLimit .*Partial", get_query_plan(spark, odd_dir, "head_rows")
    )
