"""Streams: final results independent of batch boundaries, restarts and replays."""

import datetime as dt
import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from fxrates.plans import runs
from fxrates.sources.tables import read_table
from tests import brute
from tests.oracle import assert_same_rows


def _rows(data_dir, table):
    return pq.read_table(os.path.join(data_dir, f"{table}.parquet")).to_pylist()


def _split_into_files(data_dir, table, parts, folder):
    """Write the table as ``parts`` files in fetched_at order, with increasing modification times."""
    t = pq.read_table(os.path.join(data_dir, f"{table}.parquet")).sort_by("fetched_at")
    os.makedirs(folder, exist_ok=True)
    step = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def _stage(src_paths, folder, upto):
    """Make the first ``upto`` source files visible in the stream folder."""
    os.makedirs(folder, exist_ok=True)
    for p in src_paths[:upto]:
        target = os.path.join(folder, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


def _drop_last_commit(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        path = os.path.join(commits, name)
        if os.path.exists(path):
            os.remove(path)


@pytest.fixture(scope="module")
def daily_parts(data_dir):
    return _split_into_files(data_dir, "daily_responses", 4, tempfile.mkdtemp(prefix="fxrates-src-"))


def _expected_daily_inserts(data_dir):
    rows = brute.accepted_daily(_rows(data_dir, "daily_responses"))
    best = brute.keep_min(rows, lambda r: (r[0], r[2]), lambda r: (r[4], r[3], r[1]))
    stored = {(r["date"], r["target_currency"]) for r in _rows(data_dir, "exchange_rates")}
    return [r[:4] for r in best if (r[0], r[2]) not in stored]


def _part_files(data_root, tmp_path):
    """The response tables of a small data folder, each stored as a folder of three part files."""
    for table in ("daily_responses", "range_responses"):
        _split_into_files(f"{data_root}/sf0.001", table, 3, str(tmp_path / f"{table}.parquet"))
    for table in ("exchange_rates", "backfill_requests"):
        os.symlink(f"{data_root}/sf0.001/{table}.parquet", tmp_path / f"{table}.parquet")
    return str(tmp_path)


@pytest.mark.parametrize(
    "name",
    [
        "stream_fetch_health",
        "stream_quarantine_counts",
        "stream_late_alerts",
        "stream_archive_daily",
        "stream_current_rates",
        "incremental_ingest",
        "range_incremental_ingest",
    ],
)
def test_streams_read_tables_of_many_files(spark, data_root, tmp_path, name):
    run = getattr(runs, name)
    one_file = [tuple(r) for r in run(spark, f"{data_root}/sf0.001").collect()]
    many_files = [tuple(r) for r in run(spark, _part_files(data_root, tmp_path)).collect()]
    assert one_file
    assert_same_rows(many_files, one_file, context=name)
