import random
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import (
    SMALL_PARTS_CONF,
    row_multiset,
    create_df,
    get_query_plan,
    settings,
)
from tillhouse.storage.files import ReleasedFileTracker, TemporaryFolder
from tillhouse.storage.layout import (
    MAX_SMALL_PARTS,
    Layout,
    Part,
    select_parts_to_compact,
)
from tillhouse.storage.scratch import (
    SHUFFLE_CLEANUP_CONF,
    Workspace,
    materialize,
    create_scratch_folder,
)
from tillhouse.storage.table import TableNotFoundError, Table

SCHEMA = "id bigint, value string"
ID_LAYOUT = Layout("id", ["id"])
AT_ONCE = timedelta(0)
AN_HOUR = timedelta(hours=1)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    table = Table(spark, str(tmp_path / "table"), ID_LAYOUT)
    table.replace(create_df(spark, SCHEMA, [(1, "a"), (2, "b"), (None, "n")]), run=1)
    return table


@pytest.fixture
def large(spark, tmp_path):
    """Yield a table of the even IDs below 20,000, split into about a dozen parts."""
    with settings(spark, SMALL_PARTS_CONF):
        table = Table(spark, str(tmp_path / "large"), ID_LAYOUT)
        table.replace(
            materialize(
                spark.range(0, 20_000, 2).withColumn(
                    "value", F.md5(F.col("id").cast("string"))
                )
            )
        )
        yield table


def reopen_table(table: Table) -> Table:
    return Table(table.spark, table.path, table.layout)


def get_input_files(df: DataFrame) -> set[Path]:
    return {Path(path.removeprefix("file://")) for path in df.inputFiles()}


def test_upsert_updates_and_deletes_by_null_safe_key(spark, table, either_size):
    updates_df = create_df(spark, SCHEMA, [(2, None), (3, "c"), (None, "m")])
    deletes_df = table.read().filter("id = 1")
    assert table.upsert(updates_df, ["id"], deletes_df) == 3
    assert row_multiset(reopen_table(table).read()) == row_multiset(
        [(2, None), (3, "c"), (None, "m")]
    )


def test_replace_groups_overwrites_whole_groups_and_never_matches_null_keys(
    spark, table, either_size
):
    table.replace_groups(
        create_df(spark, SCHEMA, [(2, "x")] * 30 + [(3, "c"), (3, "c"), (None, "m")]),
        ["id"],
    )
    table.replace_groups(create_df(spark, SCHEMA, [(2, "y"), (2, "y")]), ["id"])
    assert row_multiset(table.read()) == row_multiset(
        [(1, "a"), (2, "y"), (2, "y"), (3, "c"), (3, "c"), (None, "n"), (None, "m")]
    )


def test_repeated_upserts_match_reference_dict_and_read_needs_no_join_or_shuffle(
    spark, large
):
    rng, expected = random.Random(0), dict(large.read().collect())
    for step in range(6):
        batch = dict.fromkeys(
            [None, 2**62 - step, *rng.sample(range(-500, 21_000), 3)], str(step)
        )
        large.upsert(create_df(spark, SCHEMA, batch.items()), ["id"])
        expected |= batch
    assert row_multiset(large.read()) == row_multiset(expected.items())
    assert row_multiset(large.read(only=spark.range(30, 45, 2))) == row_multiset(
        (key, expected[key]) for key in range(30, 45, 2)
    )
    assert [
        operator
        for operator in ("Join", "Exchange")
        if operator in get_query_plan(large.read())
    ] == []
    rows_in_file_order = (
        large.read_with_places().dropna().orderBy("_file", "_place").collect()
    )
    assert rows_in_file_order == sorted(
        rows_in_file_order, key=lambda row: (row._file, row.id)
    )


def test_reads_and_upserts_by_key_touch_only_matching_files(spark, large):
    files_before = get_input_files(large.read())
    for _ in range(2):
        batch_df = create_df(
            spark, SCHEMA, [(2, "old"), (19_990, "recent"), (20_001, "new")]
        )
        assert len(get_input_files(large.read(only=batch_df.select("id")))) <= 3
        large.upsert(batch_df, ["id"])
    assert (
        len(files_before) >= 8
        and len(files_before - get_input_files(large.read())) == 2
    )
    assert len(get_input_files(large.read(only=spark.range(10_000, 10_001)))) == 1


def test_small_appends_are_compacted_without_rewriting_large_parts(spark, large):
    files_before = get_input_files(large.read())
    for step in range(MAX_SMALL_PARTS + 2):
        large.append(create_df(spark, SCHEMA, [(30_000 + step, "new")]).coalesce(1))
    assert (
        files_before < get_input_files(large.read())
        and len(get_input_files(large.read()) - files_before) <= 3
    )
    assert large.read().count() == 10_000 + MAX_SMALL_PARTS + 2


def test_small_parts_are_compacted_only_next_to_modified_part_or_in_long_runs():
    sizes = [1, 90] * MAX_SMALL_PARTS + [1] * MAX_SMALL_PARTS
    parts = [Part(str(key), size, key, key, None, {}) for key, size in enumerate(sizes)]
    assert (
        select_parts_to_compact([parts[3]], parts, 100)
        == parts[2:5] + parts[-MAX_SMALL_PARTS:]
    )


def test_empty_upsert_writes_nothing(spark, table):
    paths_before = set(Path(table.path).rglob("*"))
    assert table.upsert(create_df(spark, SCHEMA, []), ["id"], run=1) == 0
    assert set(Path(table.path).rglob("*")) == paths_before


def test_failed_write_is_not_visible_to_readers(spark, table):
    rows_before = row_multiset(table.read())
    failing_df = spark.range(100).withColumn(
        "value", F.when(F.col("id") == 99, F.raise_error("disk full")).otherwise("z")
    )
    for write in (table.replace, table.append):
        with pytest.raises(Exception, match="disk full"):
            write(failing_df, run=2)
    assert row_multiset(reopen_table(table).read()) == rows_before
    assert reopen_table(table).notes == {"run": 1}


def test_reader_keeps_snapshot_after_table_is_replaced_and_dropped(spark, table):
    snapshot_df = table.read()
    table.replace(create_df(spark, "id int", [(1,)]))
    table.drop()
    table.drop()
    assert snapshot_df.count() == 3
    with pytest.raises(TableNotFoundError):
        reopen_table(table).read()


def test_stale_writer_fails_on_commit_conflict(spark, table):
    stale_writer = reopen_table(table)
    table.upsert(create_df(spark, SCHEMA, [(1, "first")]), ["id"])
    with pytest.raises(FileExistsError):
        stale_writer.upsert(create_df(spark, SCHEMA, [(1, "second")]), ["id"])
    assert (1, "first") in row_multiset(reopen_table(table).read())


def test_rejects_schema_mismatch_and_lookup_by_non_layout_column(spark, table):
    with pytest.raises(ValueError, match="replace it"):
        table.append(create_df(spark, "id int, value string", []))
    with pytest.raises(ValueError, match="not laid out by value"):
        table.read(only=table.read().select("value"))


def test_read_after_watermark_scans_only_newer_files(spark, tmp_path):
    table = Table(spark, str(tmp_path), Layout("id", marks=["at"]))
    timestamps = [
        datetime(2025, 1, 1, 0, 0, 0, microsecond) for microsecond in range(3)
    ]
    assert table.mark("at") is None
    with settings(spark, SMALL_PARTS_CONF):
        for ts, ids in zip(timestamps, (range(-9_000, 2), [2, 3], [3]), strict=True):
            table.upsert(
                materialize(
                    create_df(
                        spark, "id int, at timestamp_ntz", [(key, ts) for key in ids]
                    )
                ),
                ["id"],
            )
    incremental_df = table.read_after("at", timestamps[0])
    assert table.mark("at") == timestamps[2]
    assert row_multiset(incremental_df) == row_multiset(
        [(2, timestamps[1]), (3, timestamps[2])]
    )
    assert get_input_files(incremental_df) < get_input_files(table.read())
    assert table.read_after("at", timestamps[2]).isEmpty()


def test_cleanup_deletes_only_own_replaced_files_after_grace_period(spark, table):
    other_writer_files = get_input_files(table.read())
    tracker = ReleasedFileTracker(spark, table.path)
    tracked_table = Table(spark, table.path, ID_LAYOUT, tracker)
    tracked_table.upsert(create_df(spark, SCHEMA, [(1, "y")]), ["id"])
    replaced_files = get_input_files(tracked_table.read())
    tracked_table.upsert(create_df(spark, SCHEMA, [(1, "z")]), ["id"])
    assert tracker.free(AN_HOUR) == {} and all(path.exists() for path in replaced_files)
    assert sum(tracker.free(AT_ONCE).values()) > 0
    assert set(
        Path(table.path).rglob("*.parquet")
    ) == other_writer_files | get_input_files(tracked_table.read())
    assert row_multiset(reopen_table(table).read()) == row_multiset(
        [(1, "z"), (2, "b"), (None, "n")]
    )
    tracked_table.drop()
    tracker.free(AT_ONCE)
    assert set(Path(table.path).rglob("*.parquet")) == other_writer_files


def test_unused_paths_respect_grace_period_and_exclude_live_files(spark, large):
    files_before = get_input_files(large.read())
    large.upsert(create_df(spark, SCHEMA, [(2, "z")]), ["id"])
    assert reopen_table(large).unused_paths(AN_HOUR) == []
    manifest, *unused_files = map(Path, reopen_table(large).unused_paths(AT_ONCE))
    assert manifest.name == "001.json"
    assert set(unused_files) == files_before - get_input_files(large.read())


def test_scratch_data_is_written_to_shared_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    with Workspace(session, "trial") as workspace:
        assert (
            workspace.store(session.range(3)).count() == 3
            and len(list(tmp_path.iterdir())) == 1
        )
    assert (
        list(tmp_path.iterdir()) == []
        and session.conf.get(SHUFFLE_CLEANUP_CONF) == "false"
    )
    assert Path(create_scratch_folder(session, "trial").path).parent == tmp_path
    assert all(
        str(tmp_path) in path for path in materialize(session.range(3)).inputFiles()
    )


def test_temporary_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "neighbour").touch()
    with TemporaryFolder(spark, str(tmp_path), "trial") as folder:
        spark.range(3).write.parquet(f"{folder}/rows")
    assert [path.name for path in tmp_path.iterdir()] == ["neighbour"]
