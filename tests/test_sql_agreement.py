"""Every query with reference SQL returns the same rows as that SQL does in DuckDB."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.support import assert_matches_sql, settings
from wakeline.cli.queries import QUERIES


def _get_reference_sql(name):
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if _get_reference_sql(name)]

# One query from each category, for tests that don't need to cover every query.
REPRESENTATIVE_QUERIES = [
    "clean_positions",
    "cleaning_report",
    "column_profile",
    "raw_day_landing",
    "stream_ingest_null_only",
    "feed_bounding_boxes",
    "ingest_lag_report",
    "track_segments",
    "port_voyages",
    "zone_visits",
    "vessel_encounters",
    "stream_vessel_sessions",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases(spark, odd_dir, name):
    assert (
        assert_matches_sql(
            QUERIES[name](spark, odd_dir), odd_dir, _get_reference_sql(name)
        )
        > 0
    )


@pytest.mark.parametrize("name", REPRESENTATIVE_QUERIES)
def test_matches_sql_on_normal_traffic_with_ansi_mode_off(spark, sample_dir, name):
    with settings(spark, {"spark.sql.ansi.enabled": "false"}):
        assert_matches_sql(
            QUERIES[name](spark, sample_dir), sample_dir, _get_reference_sql(name)
        )


@pytest.mark.parametrize("name", REPRESENTATIVE_QUERIES)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, empty_dir), empty_dir, _get_reference_sql(name)
    )
