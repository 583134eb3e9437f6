from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from tablewright.model.table import TableSpec
from tablewright.plans import lineage
from tablewright.sources.catalog import recreate_schema
from tablewright.sources.output import VersionedOutput
from tablewright.sources.tables import literal_table
from tests.support import to_multiset

IDS_TABLE_SPEC = TableSpec("ids", {"id": "bigint"})


def test_failed_run_preserves_previous_version_and_cleans_up_files(
    spark, frame, output_dir
):
    output = VersionedOutput(spark, output_dir)
    output.publish({"numbers": frame("n int", [(1,)])}, note="first")
    with pytest.raises(OSError, match="stopped"), output.drafting() as draft:
        draft.write(numbers=frame("n int", [(2,)]))
        assert output.latest().report == {"note": "first"}
        raise OSError("stopped")
    assert to_multiset(output.latest().read("numbers")) == to_multiset([(1,)])
    assert len(list(Path(output_dir, "data").iterdir())) == 1


def test_published_version_cannot_be_overwritten(spark, frame, output_dir):
    output = VersionedOutput(spark, output_dir)
    with output.drafting("monday") as draft:
        draft.write(numbers=frame("n int", []))
    with pytest.raises(FileExistsError), output.drafting("monday") as draft:
        draft.write(numbers=frame("n int", [(2,)]))
    assert output.latest().read("numbers").count() == 0


def test_temporary_snapshots_use_checkpoint_dir_and_are_cleaned_up(spark, frame):
    with lineage.temporary_snapshots():
        snapshot = lineage.Snapshot(frame("n int", [(1,), (2,)]), total=F.sum("n"))
        snapshot_file = Path(snapshot.rows.inputFiles()[0].removeprefix("file://"))
        assert snapshot.measures == {"total": 3}
        assert snapshot_file.exists() and snapshot_file.is_relative_to(
            lineage.get_checkpoint_dir(spark).removeprefix("file:")
        )
    assert not snapshot_file.parent.exists()


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        lineage.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_literal_table_applies_schema_and_allows_nulls(spark):
    df = literal_table(
        spark, {"code": "string", "size": "bigint"}, [("it's", 1), (None, None)]
    )
    assert (df.dtypes, to_multiset(df)) == (
        [("code", "string"), ("size", "bigint")],
        to_multiset([("it's", 1), (None, None)]),
    )


def test_recreate_schema_replaces_tables_without_deleting_data(
    spark, frame, output_dir
):
    output = VersionedOutput(spark, output_dir)
    old_version, new_version = (
        output.publish({name: frame("n int", [(1,)])}) for name in ("old", "new")
    )
    recreate_schema(spark, "rebuilt", old_version, ["old"])
    recreate_schema(spark, "rebuilt", new_version, ["new"])
    assert not spark.catalog.tableExists("rebuilt.old")
    assert spark.table("rebuilt.new").count() == old_version.read("old").count() == 1


def test_recreate_schema_does_not_drop_externally_created_schema(spark, output_dir):
    spark.sql("CREATE SCHEMA theirs")
    with pytest.raises(ValueError, match="did not publish"):
        recreate_schema(
            spark, "theirs", VersionedOutput(spark, output_dir).publish({}), []
        )
