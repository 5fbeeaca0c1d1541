"""Test that stores commit batches atomically and never modify published files."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import (
    read_published_files,
    session_settings,
    stop_before_publishing,
    create_df,
)
from wayclock.runtime import (
    RollingCheckpoint,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from wayclock.sources.formats import Parquet
from wayclock.sources.store import KeyedStore, StateStore, Store

SCHEMA = "seq bigint, name string"


def read_sorted_rows(store) -> list[tuple]:
    return sorted(map(tuple, store.read().collect()))


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, values, SCHEMA)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "my table", Parquet(SCHEMA))


def test_labeled_append_is_idempotent(store, rows):
    assert read_sorted_rows(store) == []
    written_counts = [
        store.append(rows((1, "a")), label) for label in ("x", "x", "y", "", "")
    ]
    assert written_counts == [1, 0, 1, 1, 1]
    assert store.row_count() == len(read_sorted_rows(store)) == 4
    with pytest.raises(ValueError, match="label"):
        store.append(rows((1, "a")), "../elsewhere")


def test_append_unseen_skips_existing_rows(store, rows):
    assert store.append_unseen(rows((1, "a"), (5, "b"))) == 2
    assert store.append_unseen(rows((3, "b"), (5, "b"), (7, "b"))) == 2
    paths_before = sorted(Path(store.folder).iterdir())
    assert store.append_unseen(rows((1, "a"))) == store.append_unseen(rows()) == 0
    assert sorted(Path(store.folder).iterdir()) == paths_before


def test_null_seq_rows_are_deduplicated_by_value_and_occurrence_count(store, rows):
    assert store.append_unseen(rows((None, "a"))) == 1
    assert store.append_unseen(rows((None, "a"), (None, "a"), (None, "b"))) == 2
    assert store.append_unseen(rows((None, "a"), (None, "a"), (None, "b"))) == 0


def test_superseded_state_from_current_run_is_removed(spark, tmp_path, rows):
    StateStore(spark, tmp_path, SCHEMA, ["name"]).upsert(
        rows((0, "old")), "earlier-run"
    )
    state_store = StateStore(spark, tmp_path, SCHEMA, ["name"], fold_after=2)
    for batch_id in range(1, 5):
        state_store.upsert(rows((batch_id, "new")), f"batch-{batch_id}")
    assert read_sorted_rows(state_store) == [(0, "old"), (4, "new")]
    assert [batch.label for batch in state_store.batches()] == [
        "earlier-run",
        "batch-4",
    ]


def test_interrupted_replace_preserves_existing_table(store, rows):
    store.append(rows((1, "old")))
    files_before = read_published_files(store.folder)
    with stop_before_publishing("table"):
        store.replace(rows((2, "new")))
    assert read_sorted_rows(store) == [(1, "old")]
    store.replace(rows((2, "new")))
    assert read_sorted_rows(store) == [(2, "new")]
    store.replace(rows())
    assert read_sorted_rows(store) == []
    assert (
        files_before
        and files_before.items() <= read_published_files(store.folder).items()
    )


def test_upserts_replace_all_rows_for_key_and_are_compacted(spark, tmp_path, rows):
    keyed_store = KeyedStore(spark, tmp_path, SCHEMA, ["name"], fold_after=2)
    keyed_store.upsert(rows((1, "a"), (2, "a"), (3, "b"), (4, "c")))
    keyed_store.upsert(rows((5, "a")))
    assert read_sorted_rows(keyed_store) == [(3, "b"), (4, "c"), (5, "a")]
    keyed_store.upsert(rows((6, "b"), (7, "b")))
    assert read_sorted_rows(keyed_store) == [(4, "c"), (5, "a"), (6, "b"), (7, "b")]
    assert len(keyed_store.live_batches()) == 1


@pytest.fixture
def shared_folder(spark, tmp_path):
    """Yield a per-test checkpoint directory with a sentinel file the library must not touch."""
    (tmp_path / "bystander").touch()
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": tmp_path}):
            yield tmp_path
    assert (tmp_path / "bystander").exists()


def test_rolling_checkpoint_retains_only_latest_state(spark, shared_folder):
    checkpoint = RollingCheckpoint(spark, "loop")
    state_df = spark.range(1)
    for _ in range(3):
        state_df = checkpoint.advance(state_df.selectExpr("id + 1 AS id"))
    assert state_df.first().id == 3
    assert len(list(shared_folder.rglob("state-*"))) == 1


def test_scratch_scope_removes_only_tables_created_in_scope(spark, shared_folder):
    existing_df = materialize(spark.range(2), "before")
    with scratch_scope():
        assert materialize(existing_df, "inside").count() == 2
    assert existing_df.count() == 2
    assert [path.name.split("-")[0] for path in shared_folder.glob("*/*")] == ["before"]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(
            SimpleNamespace(sparkContext=spark_context, conf={}), "anything"
        )
