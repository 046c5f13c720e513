"""Streams: results equal a batch run, across several micro-batches, late files, a restart and a replay."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tracewright.sources import lines
from tracewright.sources.tables import read_table
from tracewright.streaming import ingest, windows


def _write_parts(df, folder: str, key: str, n: int) -> list[str]:
    """Write ``df`` as ``n`` files, newest part first, so older rows arrive late."""
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(n))
    paths = []
    for i in reversed(range(n)):
        path = os.path.join(folder, f"part-{len(paths):03d}")
        df.where(bucket == i).orderBy(F.col(key).desc()).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(paths: list[str], source: str, upto: int) -> None:
    """Make the first ``upto`` written parts visible to the stream source folder."""
    os.makedirs(source, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for f in glob.glob(os.path.join(p, "*.parquet")):
            target = os.path.join(source, f"{i:03d}-{os.path.basename(f)}")
            if not os.path.exists(target):
                os.link(f, target)


def _drop_last_commit(checkpoint: str) -> None:
    """Forget that the last micro-batch committed, as after a crash between its write and its commit."""
    commits = sorted(glob.glob(os.path.join(checkpoint, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


@pytest.mark.parametrize(
    "name,table,order",
    [
        ("stream_eviction_counts", "task_events", "time"),
        ("stream_job_state", "job_events", "time"),
        ("stream_machine_cpu_windows", "task_usage", "start_time"),
    ],
)
def test_stream_equals_batch_after_restart_and_replay(spark, data_dir, name, table, order):
    src = read_table(spark, os.path.join(data_dir, "odd"), table)
    scratch = tempfile.mkdtemp(prefix="stream-")
    parts = _write_parts(src, os.path.join(scratch, "parts"), order, 4)
    source, out, ckpt = (os.path.join(scratch, d) for d in ("source", "out", "checkpoint"))
    _stage(parts, source, 2)
    windows.run_stream(spark, name, source, out, ckpt, max_files=1)
    _stage(parts, source, 4)
    windows.run_stream(spark, name, source, out, ckpt, max_files=1)
    _drop_last_commit(ckpt)
    got = windows.run_stream(spark, name, source, out, ckpt, max_files=1)
    _, build, _ = windows.STREAMS[name]
    expected = build(src)
    assert sorted(got.columns) == sorted(expected.columns)
    cols = expected.columns
    assert_same_rows([tuple(r) for r in got.select(*cols).collect()], [tuple(r) for r in expected.collect()])


def test_ingest_stream_equals_batch_after_restart_and_replay(spark, data_dir):
    src = read_table(spark, os.path.join(data_dir, "odd"), "trace_lines")
    redelivered = src.where(F.col("line_number") % 7 == 0).withColumn("landed_at", F.col("landed_at") + 10**9)
    scratch = tempfile.mkdtemp(prefix="ingest-")
    parts = _write_parts(src.unionByName(redelivered), os.path.join(scratch, "parts"), "landed_at", 3)
    source, out, ckpt = (os.path.join(scratch, d) for d in ("source", "out", "checkpoint"))
    _stage(parts, source, 1)
    ingest.run_ingest(spark, source, out, ckpt, max_files=1)
    _stage(parts, source, 3)
    ingest.run_ingest(spark, source, out, ckpt, max_files=1)
    _drop_last_commit(ckpt)
    got = ingest.run_ingest(spark, source, out, ckpt, max_files=1)
    expected = lines.line_tallies(src.unionByName(redelivered))
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])
    typed = ingest.typed_table(spark, out, "task_events")
    batch = lines.parse_lines(src, "task_events")
    assert typed.count() == batch.count()
    assert typed.select("shard", "line_number").distinct().count() == batch.count()
