from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import make_df, rows
from viewtide.session import temporary_settings
from viewtide.storage.folders import Location
from viewtide.storage.increments import IncrementalTable, ExpiringTable
from viewtide.storage.results import ResultFolder, append_once, read_result, write_table
from viewtide.storage.scratch import Materialized, scratch_folder, scratch_scope
from viewtide.storage.table import BatchId, Table


@pytest.fixture
def counts(spark):
    return lambda *values: make_df(spark, values, "day long, item long, n long")


def test_overwrite_is_visible_to_all_readers_and_preserves_other_files(
    spark, counts, output
):
    write_table(counts((1, 1, 1)), output)
    write_table(counts((2, 2, 2)), output)
    assert rows(spark.read.parquet(output)) == [(2, 2, 2)]
    assert pq.read_table(output).to_pylist() == [{"day": 2, "item": 2, "n": 2}]

    unrelated_file = Path(output, "notes.txt")
    unrelated_file.write_text("kept")
    write_table(counts((3, 3, 3)), output)
    assert rows(read_result(spark, output)) == [(3, 3, 3)]
    assert unrelated_file.read_text() == "kept"
    replaced_files = map(str, Path(output).glob("_replaced-*/*.parquet"))
    assert rows(spark.read.parquet(*replaced_files)) == [(1, 1, 1), (2, 2, 2)]


def test_failed_write_leaves_table_unchanged(spark, counts, output):
    write_table(counts((1, 1, 1)), output)
    failing_df = spark.range(9).select(
        F.when(F.col("id") == 8, F.raise_error("lost")).otherwise(1)
    )
    with pytest.raises(Exception, match="lost"):
        write_table(failing_df.toDF("n"), output)
    assert rows(spark.read.parquet(output)) == [(1, 1, 1)]


@pytest.mark.parametrize("moves", range(3, 8))
def test_interrupted_replace_is_detected_and_recovered(
    spark, counts, output, monkeypatch, moves
):
    ResultFolder(spark, output, "day").replace(counts((1, 1, 1), (2, 1, 1)))
    original_move_to = Location.move_to
    remaining_moves = iter(range(moves))

    def move_or_crash(source, target):
        if next(remaining_moves, None) is None:
            raise OSError("machine lost")
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="machine lost"):
        patch.setattr(Location, "move_to", move_or_crash)
        ResultFolder(spark, output, "day").replace(counts((2, 5, 5), (3, 5, 5)))
    with pytest.raises(OSError, match="being replaced"):
        read_result(spark, output)
    assert rows(ResultFolder(spark, output, "day").read()) == [(2, 5, 5), (3, 5, 5)]


def test_replace_rejects_rows_outside_target_partitions(spark, counts, output):
    folder = ResultFolder(spark, output, "day")
    folder.replace(counts((1, 1, 1), (2, 1, 1)))
    with pytest.raises(ValueError):
        folder.replace(counts((2, 5, 5)), [1])
    assert rows(read_result(spark, output)) == [(1, 1, 1), (2, 1, 1)]


def test_merge_sums_and_inserts_without_rewriting_existing_files(spark, counts, output):
    table = IncrementalTable(spark, output, ["day", "item"], {"n": "sum"})
    table.add(counts((-1, 1, 1), (2, 1, 1)), BatchId("a", 0))
    files_before = set(table.read().inputFiles())
    table.add(counts((2, 1, 5), (3, 1, 7)), BatchId("a", 1))
    assert rows(read_result(spark, output)) == [(-1, 1, 1), (2, 1, 6), (3, 1, 7)]
    assert files_before < set(table.read().inputFiles())


def test_merge_is_idempotent_per_stream_and_batch(spark, counts, output):
    for batch in [
        BatchId("a", 0),
        BatchId("a", 1),
        BatchId("a", 1),
        BatchId("b", 0),
        BatchId("a", 0),
    ]:
        IncrementalTable(spark, output, ["day", "item"], {"n": "sum"}).add(
            counts((1, 1, 1)), batch
        )
    assert rows(read_result(spark, output)) == [(1, 1, 3)]


def test_upsert_replaces_and_inserts(spark, counts, output):
    table = IncrementalTable(spark, output, ["day", "item"])
    table.add(counts((1, 1, 1), (1, 2, 1)), BatchId("a", 0))
    table.add(counts((1, 2, 9), (1, 3, 9)), BatchId("a", 1))
    assert rows(read_result(spark, output)) == [(1, 1, 1), (1, 2, 9), (1, 3, 9)]


def test_expiring_table_drops_old_rows_and_limits_part_count(spark, counts, output):
    expiring = ExpiringTable(spark, output, "day")
    for day in range(18):
        expiring.add(
            counts((day, 1, 1)), BatchId("a", day), newest=day, expired=day - 5
        )
    assert [day for day, _, _ in rows(expiring.table.read())] == list(range(12, 18))
    assert len(expiring.table.parts) == 2


def test_writer_cleans_up_only_its_own_old_versions(spark, counts, output):
    Table(spark, output).replace(counts((0, 0, 0)), BatchId("earlier", 0))
    table = Table(spark, output)
    previous_run_df = table.read()
    for n in range(14):
        table.replace(counts((n, n, n)), BatchId("a", n))
    assert len(list(Path(output).glob("data-*"))) < 15
    assert len(list(Path(output).glob("_versions/version-*"))) < 15
    assert rows(previous_run_df) == [(0, 0, 0)]
    assert rows(Table(spark, output).read()) == [(13, 13, 13)]
    assert (13, 13, 13) not in rows(spark.read.parquet(*table.unused_folders()))


def test_append_is_idempotent_and_partitioned_by_event_date(spark, counts, output):
    for batch_number in (0, 1, 1):
        batch_df = counts((0, batch_number, 1), (1, batch_number, 1))
        append_once(batch_df, output, BatchId("a", batch_number), F.col("day") * 86_400)
    append_once(counts(), output, BatchId("a", 2))
    assert rows(read_result(spark, output)) == [
        (0, 0, 1),
        (0, 1, 1),
        (1, 0, 1),
        (1, 1, 1),
    ]
    assert spark.read.parquet(output).filter("event_date = '1970-01-02'").count() == 2
    assert len(list(Path(output).glob("event_date=*/batch=*"))) == 4


def test_materialized_collects_metrics_during_write(counts):
    materialized = Materialized(counts((1, 1, 2), (1, 2, 3)), total=F.sum("n"))
    assert (materialized.count, materialized.totals["total"]) == (2, 5)
    assert rows(materialized.rows) == [(1, 1, 2), (1, 2, 3)]


def test_scratch_scope_deletes_only_folders_created_inside_it(spark):
    outside = scratch_folder(spark, "outside")
    with scratch_scope():
        inside = scratch_folder(spark, "inside")
    assert outside.exists() and not inside.exists()


def test_scratch_folder_uses_shared_checkpoint_dir(spark, tmp_path):
    spark_conf = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": str(tmp_path),
    }
    with temporary_settings(spark, spark_conf):
        assert Path(scratch_folder(spark, "test").path).parent == tmp_path
