"""Tests for scratch folders and versioned tables."""

import pytest

from tests.support import collect_sorted_rows, settings
from wakeline.sources import scratch, versioned
from wakeline.sources.storage import StoragePath
from wakeline.sources.versioned import VersionedTable, these_parts


@pytest.fixture
def counters(spark, tmp_path):
    return VersionedTable(
        spark, str(tmp_path), "key BIGINT, total BIGINT", part="key DIV 10"
    )


def create_unit_totals_df(spark, *keys):
    return spark.range(1).selectExpr(
        f"explode(array({', '.join(f'{key}L' for key in keys)})) AS key", "1L AS total"
    )


def add_up(rows):
    return rows.groupBy("key").sum("total").toDF("key", "total")


def test_scratch_folder_is_created_in_shared_checkpoint_dir(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.wakeline.test.shared")
    with settings(spark, {"spark.wakeline.test.shared": str(tmp_path)}):
        folder = scratch.create_scratch_folder(spark, "test")
        assert folder.startswith(
            str(tmp_path)
        ) and folder != scratch.create_scratch_folder(spark, "test")


def test_local_scratch_folder_does_not_change_checkpoint_dir(spark, monkeypatch):
    original_checkpoint_dir = spark.sparkContext.getCheckpointDir()
    with monkeypatch.context() as patch:
        patch.setattr(scratch, "CHECKPOINT_SETTING", "spark.wakeline.test.unset")
        patch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
        assert StoragePath(spark, scratch.create_scratch_folder(spark, "test")).exists()
    assert spark.sparkContext.getCheckpointDir() == original_checkpoint_dir


def test_workspace_deletes_tables_on_exit(spark):
    with scratch.Workspace(spark, "test") as workspace:
        stored, total = workspace.store_measured(spark.range(5), "numbers", "sum(id)")
        files = stored.inputFiles()
        assert (stored.count(), total) == (5, 10)
    assert files and not any(StoragePath(spark, file).exists() for file in files)


def test_scratch_folder_raises_on_cluster_without_shared_storage(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.wakeline.test.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.create_scratch_folder(spark, "test")


def test_write_json_does_not_overwrite_existing_file(spark, tmp_path):
    file = StoragePath(spark, str(tmp_path / "a.json"))
    file.write_json({"é": 1})
    with pytest.raises(FileExistsError):
        file.write_json(2)
    assert file.read_json() == {"é": 1}


def test_upsert_rewrites_only_affected_partitions(spark, counters):
    counters.upsert(create_unit_totals_df(spark, 1, 11, -11), add_up)
    unaffected_files = set(counters.read(these_parts({0, -1})).inputFiles())
    counters.upsert(create_unit_totals_df(spark, 11, 12), add_up)
    assert unaffected_files < set(counters.read().inputFiles())
    assert dict(collect_sorted_rows(counters.read())) == {-11: 1, 1: 1, 11: 2, 12: 1}
    assert dict(collect_sorted_rows(counters.read(before=1))) == {-11: 1, 1: 1, 11: 1}
    assert dict(collect_sorted_rows(counters.read(counters.changed_since(0)))) == {
        11: 2,
        12: 1,
    }


def test_upsert_is_idempotent_per_version(spark, counters):
    for version in (0, 0, 3, 3):
        counters.upsert(create_unit_totals_df(spark, 1), add_up, version)
    assert collect_sorted_rows(counters.read()) == [(1, 2)]


def test_failed_replace_leaves_table_unchanged(spark, counters):
    counters.replace(create_unit_totals_df(spark, 1))
    with pytest.raises(ValueError, match="aren't being replaced"):
        counters.replace(create_unit_totals_df(spark, 2, 99), these_parts({0}))
    with pytest.raises(Exception, match="made up"):
        counters.replace(
            create_unit_totals_df(spark, 2).filter(
                "raise_error('made up for the test') IS NULL"
            )
        )
    assert collect_sorted_rows(counters.read()) == [(1, 1)]


def test_cleanup_deletes_only_folders_from_current_run(
    spark, counters, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "KEPT_VERSIONS", 2)
    VersionedTable(spark, str(tmp_path), "key BIGINT, total BIGINT").replace(
        create_unit_totals_df(spark, 1)
    )
    counters.upsert(create_unit_totals_df(spark, 1, 11), add_up)
    for version in (2, 3, 100):
        counters.upsert(create_unit_totals_df(spark, 1), add_up, version)
    assert sorted(int(folder.name[:9]) for folder in tmp_path.glob("data/*")) == [
        0,
        1,
        3,
        100,
    ]
    assert sorted(int(file.stem) for file in tmp_path.glob("versions/*.json")) == [
        0,
        3,
        100,
    ]
    assert collect_sorted_rows(counters.read(before=100)) == [(1, 4), (11, 1)]
    assert collect_sorted_rows(counters.read()) == [(1, 5), (11, 1)]


def test_append_compacts_files_and_returns_added_rows(spark, counters, monkeypatch):
    monkeypatch.setattr(versioned, "FOLDERS_PER_PART", 2)
    for version in (0, 1, 2, 2, 3):
        assert collect_sorted_rows(
            counters.append(create_unit_totals_df(spark, version), version)
        ) == [(version, 1)]
    assert collect_sorted_rows(counters.read()) == [(key, 1) for key in range(4)]
    assert len(counters.read().inputFiles()) == 2


def test_lists_superseded_paths_from_previous_runs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "KEPT_VERSIONS", 2)
    for key in range(5):
        VersionedTable(spark, str(tmp_path), "key BIGINT, total BIGINT").replace(
            create_unit_totals_df(spark, key)
        )
    superseded = versioned.open_table(spark, str(tmp_path)).superseded_paths()
    retained = [path for path in tmp_path.glob("*/0*") if str(path) not in superseded]
    assert len(superseded) == 6 and sorted(int(path.name[:9]) for path in retained) == [
        3,
        3,
        4,
        4,
    ]
