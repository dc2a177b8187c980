"""The landing-folder reader: whole files, empty files, hidden names, arrival times."""

from __future__ import annotations

import datetime as dt
import os

from dockflow.sources.landing import read_feed


def _write(folder, name, body: bytes, epoch: int):
    path = os.path.join(folder, name)
    with open(path, "wb") as out:
        out.write(body)
    os.utime(path, (epoch, epoch))


def test_reads_whole_files_and_keeps_empty_ones(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    base = int(dt.datetime(2024, 3, 15, 1, 21, tzinfo=dt.timezone.utc).timestamp())
    # Made-up feed files: one with line breaks and trailing bytes, one empty,
    # and two whose hidden names must be skipped.
    _write(folder, "station-feed-240315-0120", '{"a": 1}\n\n  \n'.encode(), base)
    _write(folder, "station-feed-240315-0140", b"", base + 1200)
    _write(folder, ".partial", b"x", base)
    _write(folder, "_tmp", b"y", base)
    got = {r["file_name"]: (r["body"], r["landed_at"]) for r in read_feed(spark, folder).collect()}
    assert got == {
        "station-feed-240315-0120": ('{"a": 1}\n\n  \n', dt.datetime(2024, 3, 15, 1, 21)),
        "station-feed-240315-0140": ("", dt.datetime(2024, 3, 15, 1, 41)),
    }
