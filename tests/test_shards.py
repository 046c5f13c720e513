"""CSV shards: plain and gzip round trips, twins read once, booleans from 0 and 1, missing paths."""

from __future__ import annotations

import glob
import gzip
import os
import shutil
import tempfile

import pytest

from tests.compare import assert_same_rows
from tracewright.sources import shards
from tracewright.sources.shards import read_shards, write_shards
from tracewright.sources.tables import read_table


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="shards-")


def test_round_trip_plain_and_gzip(spark, data_dir, scratch):
    src = read_table(spark, os.path.join(data_dir, "odd"), "task_events")
    write_shards(src.where("job_id % 2 = 0"), scratch, "task_events", 2, compression="gzip")
    plain = os.path.join(scratch, "_p")
    write_shards(src.where("job_id % 2 <> 0 OR job_id IS NULL"), plain, "task_events", 2)
    for f in glob.glob(os.path.join(plain, "task_events", "*.csv")):
        shutil.copy(f, os.path.join(scratch, "task_events"))
    back = read_shards(spark, scratch, "task_events")
    assert back.schema == src.schema
    assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in src.collect()])


def test_plain_twin_beside_gzip_is_read_once(spark, data_dir, scratch):
    src = read_table(spark, os.path.join(data_dir, "sf0.001"), "machine_events")
    write_shards(src, scratch, "machine_events", 1, compression="gzip")
    (gz,) = glob.glob(os.path.join(scratch, "machine_events", "*.csv.gz"))
    with gzip.open(gz, "rb") as f_in, open(gz[: -len(".gz")], "wb") as f_out:
        f_out.write(f_in.read())
    assert read_shards(spark, scratch, "machine_events").count() == src.count()


def test_shards_grow_in_number_not_in_size(spark, scratch, monkeypatch):
    monkeypatch.setattr(shards, "SHARD_ROWS", 100)
    columns = ["id AS time", "id AS machine_id", "0 AS event_type", "'p' AS platform_id", "0.5D AS cpus", "0.5D AS memory"]
    for n_rows in (250, 2500):
        root = f"{scratch}/{n_rows}"
        write_shards(spark.range(0, n_rows, 1, 2).selectExpr(*columns), root, "machine_events", compression="gzip")
        sizes = [len(gzip.open(path).readlines()) for path in glob.glob(f"{root}/machine_events/*.csv.gz")]
        assert sum(sizes) == n_rows and max(sizes) <= 100
        assert read_shards(spark, root, "machine_events").distinct().count() == n_rows


def test_booleans_from_digits_and_words(spark, scratch):
    folder = os.path.join(scratch, "machine_attributes")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.csv"), "w") as f:
        f.write("1,7,a,x,0\n2,7,a,,1\n3,7,b,y,true\n4,7,b,y,\n")
    got = sorted(tuple(r) for r in read_shards(spark, scratch, "machine_attributes").collect())
    assert [r[4] for r in got] == [False, True, True, None]


def test_short_and_bad_rows_become_nulls(spark, scratch):
    folder = os.path.join(scratch, "machine_events")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.csv"), "w") as f:
        f.write("0,3,0,p,,\n0,3,0,p,,0.5\nx,3,0,p,1,1\n0,4,0,p,0.50,0.5\n")
    got = sorted((tuple(r) for r in read_shards(spark, scratch, "machine_events").collect()), key=str)
    assert (None, 3, 0, "p", 1.0, 1.0) in got
    assert (0, 4, 0, "p", 0.5, 0.5) in got
    assert sum(1 for r in got if r[4] is None) == 2


def test_missing_table_names_the_path(spark, scratch):
    with pytest.raises(FileNotFoundError, match="job_events"):
        read_shards(spark, scratch, "job_events")


def test_read_table_falls_back_to_shards(spark, data_dir, scratch):
    src = read_table(spark, os.path.join(data_dir, "sf0.001"), "job_events")
    write_shards(src, scratch, "job_events", 2, compression="gzip")
    assert read_table(spark, scratch, "job_events").count() == src.count()
