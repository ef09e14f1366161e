import random
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from quotemill import workspace
from quotemill.sinks.files import write_table
from quotemill.sinks.keyed import KeyedTable
from quotemill.sinks.screened import ValidatedOutput
from quotemill.sinks.versions import VersionStore
from quotemill.storage import SharedPath
from quotemill.workspace import small_table
from tests.comparison import assert_same_rows

ROW_SCHEMA = "id STRING, value INT, turn INT"


def keyed(spark, path, **options) -> KeyedTable:
    return KeyedTable(
        spark, str(path), StructType.fromDDL(ROW_SCHEMA), ["id"], ["turn"], **options
    )


def make_changes_df(spark, *rows):
    return small_table(spark, rows, f"{ROW_SCHEMA}, _deleted BOOLEAN")


def test_version_writes_are_atomic_and_idempotent(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path))
    df = spark.range(3)
    with pytest.raises(ZeroDivisionError), store.publishing(0) as path:
        spark.range(100).write.parquet(f"{path}/rows")
        raise ZeroDivisionError
    assert store.latest() is None and store.read_all().isEmpty()

    store.write_once(0, df)
    store.write_once(0, spark.range(50))
    store.write_once(10, spark.range(1))
    assert_same_rows(store.read_all(df.schema), [(0,), (1,), (2,), (0,)])
    assert_same_rows(VersionStore(spark, str(tmp_path)).read_latest(), [(0,)])


def test_writer_removes_only_its_own_old_versions(spark, tmp_path):
    previous_writer, current_writer = (
        VersionStore(spark, str(tmp_path), keep=2) for _ in range(2)
    )
    for writer, version_number in [
        (previous_writer, 0),
        (current_writer, 1),
        (current_writer, 2),
        (current_writer, 3),
    ]:
        with writer.publishing(version_number):
            pass
    assert [version.number for version in current_writer.all()] == [0, 2, 3]


def test_upsert_handles_out_of_order_and_duplicate_changes_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("quotemill.sinks.keyed.COMPACTION_FLOOR", 0)
    rng = random.Random(4)
    change_log = [
        (rng.choice("abcdefgh"), rng.choice([seq, None]), seq, rng.random() < 0.3)
        for seq in range(40)
    ]
    expected = {"a": ("a", -1, None), "seed": ("seed", -1, None)}
    table = keyed(spark, tmp_path).start_from(
        small_table(spark, list(expected.values()), ROW_SCHEMA)
    )
    for *row, deleted in change_log:
        expected[row[0]] = None if deleted else tuple(row)

    shuffled = rng.sample(change_log * 2, 80)
    for start in range(0, 80, 10):
        table.upsert(make_changes_df(spark, *shuffled[start : start + 10]))

    assert VersionStore(spark, str(tmp_path)).latest().number > 0
    assert_same_rows(
        KeyedTable.open(spark, str(tmp_path)).read(), filter(None, expected.values())
    )


def test_replay_after_compaction_does_not_undo_deletes_or_updates(spark, tmp_path):
    table = keyed(spark, tmp_path)
    table.upsert(make_changes_df(spark, ("gone", 1, 1, False), ("kept", 1, 1, False)))
    table.upsert(make_changes_df(spark, ("gone", None, 2, True), ("kept", 2, 2, False)))
    table.compact()
    table.upsert(make_changes_df(spark, ("gone", 1, 1, False), ("kept", 1, 1, False)))
    assert_same_rows(table.read(), [("kept", 2, 2)])


def test_read_returns_snapshot_isolated_from_later_writes(spark, tmp_path):
    table = keyed(spark, tmp_path)
    snapshots = []
    for seq in range(3):
        snapshots.append(table.read())
        table.upsert(make_changes_df(spark, ("a", seq, seq, False)))
    assert [
        [row.value for row in snapshot_df.collect()] for snapshot_df in snapshots
    ] == [[], [0], [1]]


def test_existing_table_is_not_reinitialized(spark, tmp_path):
    keyed(spark, tmp_path).start_from(small_table(spark, [("a", 1, None)], ROW_SCHEMA))
    reopened_table = keyed(spark, tmp_path).start_from(
        small_table(spark, [("b", 2, None)], ROW_SCHEMA)
    )
    assert_same_rows(reopened_table.read(), [("a", 1, None)])


def test_keyed_table_rejects_mismatched_definition(spark, tmp_path):
    schema = keyed(spark, tmp_path).schema
    with pytest.raises(ValueError, match="other columns, key or order"):
        KeyedTable(spark, str(tmp_path), schema, ["value"], ["turn"])


def test_validated_output_splits_and_counts_rows_in_one_write(spark, tmp_path):
    df = small_table(
        spark,
        [(1, "x", None), (2, "y", "odd"), (3, "z", None)],
        "id INT, raw STRING, reason STRING",
    )
    output = ValidatedOutput(df, str(tmp_path / "out"), ["id"], ["raw"])
    assert output.write() == {"accepted": 2, "quarantined": 1}
    assert_same_rows(output.accepted(), [(1,), (3,)])
    assert_same_rows(output.quarantined(), [("y", "odd")])


def test_write_table_does_not_overwrite_existing_directory(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(spark.range(1), str(tmp_path))


def test_shared_path_reuses_first_persisted_value(spark, tmp_path):
    path = SharedPath(spark, str(tmp_path / "choice.json"))
    assert [path.remembered(lambda: "first"), path.remembered(lambda: "second")] == [
        "first",
        "first",
    ]


def test_collect_at_most_raises_above_row_limit(spark):
    assert len(workspace.collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        workspace.collect_at_most(spark.range(4), 3, "rows")


def test_working_directories_are_under_configured_checkpoint_dir(spark, tmp_path):
    session = SimpleNamespace(
        sparkContext=spark.sparkContext, conf={"spark.checkpoint.dir": f"{tmp_path}/"}
    )
    assert workspace.new_folder(session, "job").startswith(f"{tmp_path}/job-")


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
