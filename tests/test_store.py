"""Test stored tables, catalog registration and scratch paths. All test data is synthetic."""

import itertools
from collections import Counter
from pathlib import Path

import pytest

from careledger.sources import store
from careledger.sources.catalog import create_database, publish_table
from careledger.sources.scratch import new_scratch_path
from careledger.sources.store import StoredTable
from tests.tables import make_df, values


def test_csv_round_trip_preserves_special_characters_and_nulls(spark, tmp_path):
    tokens = ["", " ", "\t", ",", '"', "\\", "\n", "\r", "#", "é", "\x00", "NA"]
    texts = [None, *{"".join(triple) for triple in itertools.product(tokens, repeat=3)}]
    input_df = make_df(spark, "a string, b string", [(text, text) for text in texts])
    stored_df = StoredTable(spark, str(tmp_path), fmt="csv").replace(input_df)
    assert Counter(values(stored_df)) == Counter(values(input_df))


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    original_df = table.replace(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(10).selectExpr("IF(id = 9, raise_error('stopped'), id) AS id")
        )
    assert sorted(values(StoredTable(spark, str(tmp_path)).read())) == [0, 1, 2]

    previous_location = table.location()
    table.replace(spark.range(1))
    assert (values(table.read()), table.superseded()) == ([0], [previous_location])
    assert original_df.count() == 3


def test_upsert_replaces_rows_by_key_before_and_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MAX_DELTAS", 3)
    expected = {}
    for batch in (
        {"a": 1, None: 1},
        {"a": 2, "b": 2},
        {None: 3, "a": None},
        {"b": 4},
        {"c": 5},
    ):
        table = StoredTable(spark, str(tmp_path), ["key"])
        table.upsert(make_df(spark, "key string, value int", list(batch.items())))
        expected |= batch
        assert Counter(values(table.read())) == Counter(expected.items())
    assert len(table.superseded()) == 4


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for batch_id in (0, 1, 1):
        table.append(spark.range(2), batch_id)
    assert sorted(values(table.read())) == [0, 0, 1, 1]


def test_appended_batches_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MAX_DELTAS", 2)
    table = StoredTable(spark, str(tmp_path))
    for batch_id in (*range(9), 8, 9):
        assert values(
            table.append(spark.range(batch_id, batch_id + 1, 1, 1), batch_id)
        ) == [batch_id]
    assert sorted(values(table.read())) == list(range(10))
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()


def test_publish_overwrites_table_and_rejects_schema_change(spark, workspace):
    root = workspace.folder("o'clock tabs")
    create_database(spark, workspace.database, root)
    for row_count in (5, 2):
        publish_table(spark.range(row_count), workspace.database, "tab", root)
        assert (
            spark.sql(f"SELECT count(*) FROM {workspace.database}.tab").first()[0]
            == row_count
        )
    with pytest.raises(ValueError, match="other columns"):
        publish_table(spark.range(1).toDF("renamed"), workspace.database, "tab", root)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "trial")
    second_path = new_scratch_path(spark, "trial")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_path != second_path
    assert Path(second_path).parent == Path(checkpoint_dir)
