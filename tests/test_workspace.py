from __future__ import annotations

from itertools import repeat
from types import SimpleNamespace

import pytest

from marketmill.workspace import (
    materialize,
    run_concurrently,
    scratch_scope,
    shared_folder,
    run_checkpointed_steps,
)
from tests.helpers import collect_as_set, list_data_files


def make_stub_session(master: str, settings: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    configured_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session("yarn", {}))


def test_scratch_scope_deletes_only_its_own_tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "marketmill.workspace.shared_folder", lambda spark: str(tmp_path)
    )
    outer_df = materialize(spark.range(3))
    files_before = list_data_files(tmp_path)
    with scratch_scope(spark):
        run_concurrently(spark, materialize, [spark.range(1), spark.range(2)])
        assert list_data_files(tmp_path) > files_before
    assert list_data_files(tmp_path) == files_before
    assert outer_df.count() == 3


def test_checkpointed_steps_retain_only_input_and_latest_result(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "marketmill.workspace.shared_folder", lambda spark: str(tmp_path)
    )
    input_df = materialize(spark.range(1, 2, numPartitions=1))
    tables_before_step = []

    def double_ids(df):
        tables_before_step.append(len(list_data_files(tmp_path)))
        return materialize(df).selectExpr("2 * id AS id")

    result_df = run_checkpointed_steps(
        input_df, repeat(double_ids), until=lambda df: df.first().id > 20
    )
    assert tables_before_step == [1, 2, 2, 2, 2]
    assert (
        collect_as_set(input_df),
        collect_as_set(result_df),
        len(list_data_files(tmp_path)),
    ) == ({(1,)}, {(32,)}, 2)
    with scratch_scope(spark):
        assert collect_as_set(
            run_checkpointed_steps(result_df, [double_ids, double_ids])
        ) == {(128,)}
    assert len(list_data_files(tmp_path)) == 2


def test_scratch_table_compresses_string_ids(spark):
    row_count, id_length = 50_000, 32
    ids = materialize(
        spark.range(row_count, numPartitions=1).selectExpr("md5(string(id)) AS id")
    )
    files = (
        ids.select("_metadata.file_path", "_metadata.file_size").distinct().collect()
    )
    assert sum(size for _, size in files) < 0.7 * row_count * id_length
