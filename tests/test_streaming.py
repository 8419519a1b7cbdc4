"""Streams: arrivals in several batches with restarts end in the batch result."""

import json
import os
import shutil

from viewlake.operators import curate
from viewlake.sources.months import read_months
from viewlake.sources.tables import traffic_snapshots
from viewlake.streaming import refresh


def table(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def run(q):
    q.awaitTermination()
    assert q.exception() is None


def test_month_partitioned_refresh_equals_batch(spark, data_dir, workdir):
    snaps = traffic_snapshots(spark, f"{data_dir}/sf0.001")
    snaps.repartition(3).write.json(f"{workdir}/files")
    files = sorted(f for f in os.listdir(f"{workdir}/files") if f.endswith(".json"))
    os.makedirs(f"{workdir}/in")
    for f in files:
        shutil.copy(f"{workdir}/files/{f}", f"{workdir}/in/{f}")
        run(refresh.start_incremental_refresh(refresh.snapshot_stream(spark, f"{workdir}/in"), f"{workdir}/daily", f"{workdir}/ckpt", by_month=True))
    assert table(read_months(spark, f"{workdir}/daily").drop("month")) == table(curate.daily_metrics(snaps))
