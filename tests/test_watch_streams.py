"""Streams that follow deliveries, against plain Python, for any cut into batches and with a restart."""

import datetime as dt
import os
import random

import pytest

from tonelab.streaming import sentiment, silence
from tonelab.tables import REVIEW_FILES_SCHEMA, REVIEW_LINES_SCHEMA

START = dt.datetime(2026, 1, 31, 22, 30)
DAY = dt.timedelta(hours=24)


def _stream(spark, rows, schema, cuts, tmp_path, start):
    """Deliver ``rows`` in order as one file per batch, in two runs of the stream; returns its state folder."""
    landing, state, checkpoint = (str(tmp_path / n) for n in ("landing", "state", "checkpoint"))
    os.makedirs(landing)
    bounds = [0, *cuts, len(rows)]
    for nth, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
        if nth == len(cuts) // 2 and nth:
            start(spark, landing, state, checkpoint, max_files_per_trigger=1).awaitTermination()
        part = str(tmp_path / f"part-{nth}")
        spark.createDataFrame(rows[a:b], schema).coalesce(1).write.parquet(part)
        (name,) = [f for f in os.listdir(part) if f.endswith(".parquet")]
        target = os.path.join(landing, f"{nth:04d}.parquet")
        os.link(os.path.join(part, name), target)
        os.utime(target, (1_700_000_000 + nth, 1_700_000_000 + nth))
    start(spark, landing, state, checkpoint, max_files_per_trigger=1).awaitTermination()
    start(spark, landing, state, checkpoint).awaitTermination()
    return state


def _silences(rows):
    now = max(r[3] for r in rows)
    found = set()
    for folder in {r[0].rpartition("/")[0] for r in rows}:
        times = sorted(r[3] for r in rows if r[0].rpartition("/")[0] == folder)
        for i, at in enumerate(times):
            following = times[i + 1] if i + 1 < len(times) else now
            if following - at > DAY:
                found.add((folder, at, i + 1))
    return found


@pytest.mark.parametrize("cuts", [[], [10, 11, 60, 61, 62, 100]])
def test_silent_folders(spark, tmp_path, cuts):
    pick, at, rows = random.Random(4), START, []
    for i in range(120):  # made-up deliveries; some files share a moment
        at += dt.timedelta(microseconds=pick.choice([0, 1, 3_600_000_001, 5 * 3_600_000_000]))
        rows.append((f"test/{pick.choice(['a b', 'A b', 'é', 'x/y'])}/{i}.txt" if i % 9 else f"test/rare/{i}", None, None, at))
    last = rows[-1][3]
    rows += [("test/exact/1", "", 0, last), ("test/exact/2", "", 0, last + DAY), ("test/late/1", "", 0, last + 2 * DAY + dt.timedelta(microseconds=1))]
    state = _stream(spark, rows, REVIEW_FILES_SCHEMA, cuts, tmp_path, silence.start_watch)
    found = silence.read_alarms(spark, state).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == _silences(rows)


def _hours(rows):
    hours, firsts = {}, {}
    for line_id, path, no, folder, _, written, arrived in sorted(rows, key=lambda r: (r[6], r[0])):
        hour = written.replace(minute=0, second=0, microsecond=0)
        if folder in ("pos", "neg") and arrived < hour + dt.timedelta(hours=25):
            firsts.setdefault((path, no), (hour, folder))
    for hour, folder in firsts.values():
        n, up = hours.get(hour, (0, 0))
        hours[hour] = n + 1, up + (folder == "pos")
    return {(h, n, up, up / n) for h, (n, up) in hours.items()}


@pytest.mark.parametrize("cuts", [[], [1, 40, 41, 90, 150]])
def test_hourly_sentiment(spark, tmp_path, cuts):
    pick, rows = random.Random(8), []
    for i in range(160):  # made-up deliveries; some come a day late, some again
        written = START + dt.timedelta(minutes=pick.randrange(4000))
        delay = pick.choice([1, 50, 23 * 60, 24 * 60, 25 * 60, 26 * 60, 9000])
        rows.append((i, f"train/{i // 4}", i % 4, pick.choice(["pos", "neg", "neg", "other"]), "text", written, written + dt.timedelta(minutes=delay)))
    rows += [(200 + i, *r[1:6], r[6] + dt.timedelta(minutes=i)) for i, r in enumerate(rows[:30])]
    rows.sort(key=lambda r: (r[6], r[0]))
    state = _stream(spark, rows, REVIEW_LINES_SCHEMA, cuts, tmp_path, sentiment.start_following)
    assert {tuple(r) for r in sentiment.read_hours(spark, state).collect()} == _hours(rows)
