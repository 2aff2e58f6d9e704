import pytest

from orderlake.session import run_concurrently
from orderlake.sources.filesystem import Location
from orderlake.sources.scratch import materialize, releasing_scratch, scratch_folder
from orderlake.streaming.runner import await_all, for_each_batch


def is_stored(table):
    return Location(table.sparkSession, table.inputFiles()[0]).exists()


def test_releasing_scratch_deletes_only_tables_created_in_its_scope(spark):
    before_df = materialize(spark.range(3))
    with releasing_scratch(spark):
        outer_df = materialize(spark.range(4))
        with releasing_scratch(spark):
            inner_df = materialize(spark.range(5))
        assert is_stored(outer_df) and not is_stored(inner_df)
        assert materialize(before_df) is before_df
        (other_thread_df,) = run_concurrently(
            spark, [lambda: materialize(spark.range(6))]
        )
        folder = scratch_folder(spark, "result")
    after_df = materialize(spark.range(7))

    assert not is_stored(outer_df)
    assert all(map(is_stored, [before_df, other_thread_df, after_df]))
    assert Location(spark, folder).exists()


def test_releasing_scratch_deletes_tables_on_exception(spark):
    with pytest.raises(LookupError), releasing_scratch(spark):
        scratch_df = materialize(spark.range(3))
        raise LookupError
    assert not is_stored(scratch_df)


def test_stream_keeps_output_and_deletes_scratch_tables(spark, store):
    scratch_dfs = []

    def copy_batch(batch_df, batch_id):
        scratch_dfs.append(materialize(batch_df))
        store.append("copy", scratch_dfs[-1], str(batch_id))

    store.append("numbers", spark.range(5))
    await_all(for_each_batch(store.stream("numbers"), store, "copy", copy_batch))
    assert store.read("copy").count() == 5
    assert scratch_dfs and not any(map(is_stored, scratch_dfs))
