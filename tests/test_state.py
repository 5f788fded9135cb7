"""Write-once state: published steps and committed micro-batch outputs."""

from __future__ import annotations

import pytest

from clickreports.plans.versioned import VersionedState
from clickreports.streaming.batch_outputs import BatchOutputs


def test_published_steps_are_write_once(spark, scratch_dir):
    state = VersionedState(spark, f"{scratch_dir}/state")
    assert state.current() is None
    state.publish(0, {"folder": "a"})
    state.publish(1, {"folder": "b"})
    assert state.current() == {"folder": "b", "step": 1}
    with pytest.raises(FileExistsError):
        state.publish(1, {"folder": "c"})
    assert state.current()["folder"] == "b"


def test_a_replayed_batch_is_kept_once(spark, scratch_dir):
    outputs = BatchOutputs(spark, f"{scratch_dir}/out")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    outputs.write(rows, 0)
    outputs.write(rows, 0)
    outputs.write(rows.limit(1), 1)
    outputs.write(spark.createDataFrame([], "k bigint, v string"), 2)
    read = outputs.read("k bigint, v string")
    assert sorted(tuple(r) for r in read.collect()) == [(1, "a", 0), (1, "a", 1), (2, "b", 0)]
    assert outputs.last_batch() == 2
    assert outputs.committed() == [0, 1, 2]


def test_snapshots_fold_earlier_batches(spark, scratch_dir):
    from clickreports.streaming.result_table import changes_writer, current_rows

    table = f"{scratch_dir}/table"
    write = changes_writer(spark, table, ["k"], "k string, n bigint", compact_every=2)
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 1)], [("b", 5)], [("a", 3)]]
    for batch_id, rows in enumerate(batches):
        write(spark.createDataFrame(rows, "k string, n bigint"), batch_id)
    write(spark.createDataFrame([("a", 99)], "k string, n bigint"), 1)
    assert sorted(tuple(r) for r in current_rows(spark, table, ["k"], "k string, n bigint").collect()) == [
        ("a", 3), ("b", 5), ("c", 1)
    ]
    assert sorted(
        tuple(r) for r in current_rows(spark, table, ["k"], "k string, n bigint", up_to=2).collect()
    ) == [("a", 2), ("b", 1), ("c", 1)]
