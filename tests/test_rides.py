"""Loading invented ride files: by name, once, and with unreadable rows set aside."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from dockflow.sources import rides, store

CSV = '''usertype,endid,note,startid,endtime,starttime
"Subscriber",2,"a, ""b""",1,2024-01-01 08:10:00,2024-01-01 08:00:00
"",,x,1,,2024-01-01 08:00:00.5
  ,2,x,1,soon,2024-01-02 08:00:00
,2,x,1,,2024-01-02 08:00:00
,2,x,1,,2024-01-02 08:00:00
Customer,2,x,one,,2024-01-02 08:00:00
'''
JSON = '''{"startid": 3, "starttime": "2024-01-03 08:00:00", "usertype": ""}
{"startid": "4", "endid": null, "starttime": "2024-01-03 08:00:00", "usertype": null}
{"startid": 5, "starttime": "yesterday"}
cut off {
'''


@pytest.fixture()
def root(spark, scratch):
    folder = os.path.join(scratch, "rides")
    os.makedirs(f"{folder}/older")
    for name, text in {"a.csv": CSV, "older/b.csv": "startid,starttime\n7,2024-01-03 09:00:00\n", "c.json": JSON, "notes.txt": "no rides"}.items():
        with open(f"{folder}/{name}", "w") as file:
            file.write(text)
    return store.create_store(spark, os.path.join(scratch, "store"))


def stored(spark, root):
    return Counter((r.startid, r.endid, f"{r.starttime:%d %H:%M:%S.%f}"[:13], r.endtime and f"{r.endtime:%H:%M}", r.usertype) for r in store.read_trips(spark, root).collect())


EXPECTED = Counter({(1, 2, "01 08:00:00.0", "08:10", "Subscriber"): 1, (1, None, "01 08:00:00.5", None, ""): 1, (1, 2, "02 08:00:00.0", None, "  "): 1, (1, 2, "02 08:00:00.0", None, None): 2,
                    (3, None, "03 08:00:00.0", None, ""): 1, (4, None, "03 08:00:00.0", None, None): 1, (7, None, "03 09:00:00.0", None, None): 1})


def test_files_are_loaded_once(spark, scratch, root):
    assert rides.load_rides(spark, f"{scratch}/rides", root) == ["a.csv", "c.json", "older/b.csv"]
    assert stored(spark, root) == EXPECTED
    assert rides.load_rides(spark, f"{scratch}/rides", root) == []
    with open(f"{scratch}/rides/d.json", "w") as file:
        file.write('{"startid": 9, "starttime": "2024-01-03 09:00:00"}')
    assert rides.load_rides(spark, f"{scratch}/rides", root) == ["d.json"]
    assert sum(stored(spark, root).values()) == sum(EXPECTED.values()) + 1
    assert Counter(r.payload.split(",")[0][:10] for r in store.read_quarantine(spark, root).collect()) == {"Customer": 1, '{"startid"': 1, "cut off {": 1}


def test_a_stopped_load_adds_nothing_twice(spark, scratch, root, monkeypatch):
    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as stopped, pytest.raises(InterruptedError):
        stopped.setattr(store, "_commit_compaction", stop)
        rides.load_rides(spark, f"{scratch}/rides", root)
    assert not stored(spark, root)
    rides.load_rides(spark, f"{scratch}/rides", root)
    store.compact_store(spark, root, "2024-02-01 00:00:00")
    rides.load_rides(spark, f"{scratch}/rides", root)
    assert stored(spark, root) == EXPECTED and store.read_quarantine(spark, root).count() == 3


def test_rows_of_any_width_and_files_without_a_header_are_kept(spark, scratch):
    os.makedirs(f"{scratch}/odd files")
    texts = {"a b.csv": "startid,starttime\nx,2024-01-01 08:00:00,more,,last\ny\n1,2024-01-01 08:00:00,more\n2,2024-01-01 08:00:00\n", "none.csv": "3,2024-01-01 08:00:00\n\n\"4,5\"\n"}
    for name, text in texts.items():
        with open(f"{scratch}/odd files/{name}", "w") as file:
            file.write(text)
    root = store.create_store(spark, os.path.join(scratch, "store"))
    rides.load_rides(spark, f"{scratch}/odd files", root)
    assert sorted(r.startid for r in store.read_trips(spark, root).collect()) == [1, 2]
    assert sorted(r.payload for r in store.read_quarantine(spark, root).collect()) == ["3,2024-01-01 08:00:00", "4,5", "x,2024-01-01 08:00:00,more,,last", "y"]


def test_rides_are_read_in_place_not_dealt_by_file(spark, scratch, root, capsys):
    files = [f"file:{scratch}/rides/{name}" for name in ("a.csv", "older/b.csv")]
    rides._csv_rides(spark, files).select("startid", "starttime").explain()
    plan = capsys.readouterr().out
    assert "Scan csv" in plan
    assert "Exchange" not in plan and "Join" not in plan
