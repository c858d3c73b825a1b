"""Streaming jobs end where the batch reports are, whatever the batches, order and restarts."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F
from rarity.streaming.cells import start_cell_stream


def _stream(spark, folder, schema):
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def _write_parts(spark, rows, schema, folder, parts, start=0):
    for k in range(parts):
        chunk = rows[k::parts]
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(os.path.join(folder, f"part{start + k:03d}"))


POINT_SCHEMA = "point_id long, set_id long, x double, y double"


def _points(seed=3):
    rnd = random.Random(seed)
    rows = []
    for pid in range(1500):
        set_id = rnd.choice([1, 2])
        if rnd.random() < 0.01:
            rows.append((pid, set_id, None, 1.0))
        elif rnd.random() < 0.01:
            rows.append((pid, set_id, float("nan"), 1.0))
        else:
            rows.append((pid, set_id, rnd.gauss(0, 40) if rnd.random() < 0.9 else rnd.uniform(-900, 900), rnd.gauss(0, 40)))
    return rows


LINE_SCHEMA = "feed_id long, seq long, received_at timestamp_ntz, line string"


def _lines(seed=4):
    """Made-up feed lines with copies, late lines and malformed lines, in receipt order."""
    rnd = random.Random(seed)
    t0 = dt.datetime(2026, 3, 1)
    rows = []
    for feed in (1, 2):
        for k in range(500):
            seq = 2 * k
            recv = t0 + dt.timedelta(seconds=seq + (rnd.randint(40, 400) if rnd.random() < 0.05 else 0))
            line = "bad" if rnd.random() < 0.02 else str(rnd.choice([7, 7, 7, 1, 2, 3]) if rnd.random() < 0.5 else rnd.randint(10, 90))
            rows.append((feed, seq, recv, line))
            if rnd.random() < 0.04:
                rows.append((feed, seq, recv + dt.timedelta(seconds=20), line))
    return sorted(rows, key=lambda r: r[2])


def test_cell_stream_keeps_nothing_but_its_tables(spark, tmp_path):
    """Batches build on the last cell table, without one state store for each partition that rewrites all cells."""
    src, out, ckpt = (str(tmp_path / name) for name in ("in", "cells", "ckpt"))
    for batch in range(3):
        rows = [(100 * batch + i, 1, float(i % 7 * 5), 0.0) for i in range(50)]
        spark.createDataFrame(rows, POINT_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        start_cell_stream(_stream(spark, src, POINT_SCHEMA), out, ckpt, 10.0).awaitTermination()
        cells = spark.read.parquet(f"{out}/batch={batch:012d}")
        assert cells.agg({"size": "sum"}).first()[0] == 50 * (batch + 1)
        assert cells.count() == cells.select("set_id", "i", "j").distinct().count()
    assert not os.path.exists(f"{ckpt}/state")
