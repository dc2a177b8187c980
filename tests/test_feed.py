"""Feed validation, keys and quarantine, against a brute-force Python decoder."""

from __future__ import annotations

import datetime as dt
import decimal
import json

import pytest

from dockflow.operators import feed as feed_ops
from dockflow.schemas import FEED_FILES

LANDED = dt.datetime(2024, 3, 1, 0, 0, tzinfo=dt.timezone.utc)


def _entry(**over):
    base = {"id": 1, "stationName": "S", "availableDocks": 5, "totalDocks": 10, "latitude": 40.7,
            "longitude": -73.9, "statusValue": "In Service", "statusKey": 1, "availableBikes": 5,
            "altitude": "", "lastCommunicationTime": None}
    base.update(over)
    return base


# Made-up feed documents, including deliberately broken ones.
DOCS = {
    "ok-am": json.dumps({"executionTime": "2024-03-15 01:20:34 AM", "stationBeanList": [_entry()]}),
    "ok-lower-pm": json.dumps({"executionTime": "2024-03-15 01:20:34 pm", "stationBeanList": [_entry()]}),
    "ok-midnight": json.dumps({"executionTime": "2024-03-15 12:05:00 AM", "stationBeanList": []}),
    "ok-24h": json.dumps({"stationBeanList": [_entry(latitude=40.7305, longitude=-73.9905)],
                          "executionTime": "2024-03-21 13:00:02"}),
    "cut-off": '{"executionTime":"2024-03-23 07:40:50","stationBeanList":[{"id":75,"stationName"',
    "html": "<html><head><title>502 Bad Gateway</title></head></html>\n",
    "empty": "",
    "array": "[1, 2]",
    "no-stamp": json.dumps({"generatedAt": "2024-03-21 17:20:46", "stationBeanList": []}),
    "null-stamp": json.dumps({"executionTime": None, "stationBeanList": []}),
    "no-list": json.dumps({"executionTime": "2024-03-22 00:00:44"}),
    "list-text": json.dumps({"executionTime": "2024-03-22 00:00:44", "stationBeanList": "none"}),
    "bad-stamp": json.dumps({"executionTime": "N/A", "stationBeanList": [_entry()]}),
    "trailing-text": json.dumps({"executionTime": "2024-03-15 02:00:00", "stationBeanList": [_entry()]}) + " junk",
    "odd-entry": json.dumps({"executionTime": "2024-03-15 02:00:00", "stationBeanList": [_entry(), 7, _entry(latitude="4,0.7")]}),
    "entries": json.dumps({"executionTime": "2024-03-15 02:00:00", "stationBeanList": [
        _entry(availableBikes="7"),
        _entry(latitude=40.71234567, longitude=73.1),
        _entry(latitude=None),
        _entry(latitude="north"),
        _entry(latitude=-1.5),
        _entry(lastCommunicationTime="2024-03-15 01:59:00", availableDocks=""),
        _entry(stationName="Café & \"Bar\", 5 Av", altitude="12"),
    ]}),
}


def reference_reason(body: str):
    try:
        doc = json.loads(body)
    except ValueError:
        return "bad_json", None, None
    if not isinstance(doc, dict):
        return "bad_json", None, None
    if doc.get("executionTime") is None:
        return "no_stamp", None, None
    if not isinstance(doc.get("stationBeanList"), list):
        return "no_list", None, None
    text = str(doc["executionTime"])
    for fmt in ("%Y-%m-%d %I:%M:%S %p", "%Y-%m-%d %H:%M:%S"):
        try:
            return None, dt.datetime.strptime(text, fmt), len(doc["stationBeanList"])
        except ValueError:
            pass
    return "bad_stamp", None, None


def reference_key(lat, lon):
    try:
        la, lo = decimal.Decimal(str(lat)), decimal.Decimal(str(lon))
    except (decimal.InvalidOperation, TypeError, ValueError):
        return None
    if lat is None or lon is None or la < 0 or lo > 0:
        return None
    return int(f"{_thousandths(la)}{_thousandths(-lo)}")


def _thousandths(d: decimal.Decimal) -> int:
    return int((d * 1000).quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_UP))


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame([(k, v, LANDED) for k, v in DOCS.items()], FEED_FILES)


def test_decode_matches_reference(raw):
    got = {r["file_name"]: (r["stamp"], r["entries"]) for r in feed_ops.decode_feed(raw).collect()}
    want = {}
    for name, body in DOCS.items():
        reason, stamp, n = reference_reason(body)
        if reason is None:
            want[name] = (stamp, n)
    assert got == want
    assert got["ok-midnight"][0] == dt.datetime(2024, 3, 15, 0, 5)
    assert got["ok-lower-pm"][0] == dt.datetime(2024, 3, 15, 13, 20, 34)


def test_quarantine_reasons_and_payloads(raw):
    rows = feed_ops.quarantine_feed(feed_ops.parse_feed(raw)).collect()
    files = {r["file_name"]: (r["reason"], r["payload"]) for r in rows if r["pos"] is None}
    for name, body in DOCS.items():
        reason = reference_reason(body)[0]
        if reason is None:
            assert name not in files
        else:
            assert files[name] == (reason, body)
    entries = {(r["file_name"], r["pos"]): r["payload"] for r in rows if r["pos"] is not None}
    doc = json.loads(DOCS["entries"])["stationBeanList"]
    want = {("entries", i) for i, e in enumerate(doc) if reference_key(e["latitude"], e["longitude"]) is None}
    assert set(entries) == want | {("odd-entry", 1), ("odd-entry", 2)}
    for (name, pos), payload in entries.items():
        assert json.loads(payload) == json.loads(DOCS[name])["stationBeanList"][pos]


def test_entries_keys_and_casts(raw):
    rows = {(r["file_name"], r["pos"]): r for r in feed_ops.feed_entries(raw).collect()}
    doc = json.loads(DOCS["entries"])["stationBeanList"]
    for i, e in enumerate(doc):
        assert rows[("entries", i)]["llid"] == reference_key(e["latitude"], e["longitude"])
    assert rows[("entries", 0)]["availableBikes"] == 7
    assert rows[("entries", 5)]["availableDocks"] is None
    assert rows[("entries", 5)]["lastCommunicationTime"] == dt.datetime(2024, 3, 15, 1, 59)
    assert rows[("ok-24h", 0)]["llid"] == 4073173991
    assert rows[("ok-am", 0)]["llid"] == 4070073900


def test_station_rows_keep_text_and_altitude(raw, spark):
    from dockflow.schemas import STATIONS, conform

    entries = feed_ops.explode_entries(feed_ops.parse_feed(raw)).where("file_name = 'entries'")
    rows = feed_ops.register_stations(entries, conform(spark.createDataFrame([], "llid long"), STATIONS))
    got = {r["llid"]: r for r in rows.collect()}
    # Every keyable entry of the file shares one cell: the first sighting wins.
    assert len(got) == 1
    first = next(iter(got.values()))
    assert first["altitude"] == 0 and first["id"] == 1


def test_new_snapshots_drop_stored_stamps_whole(raw, spark):
    stored = spark.createDataFrame([(dt.datetime(2024, 3, 15, 1, 20, 34),)], "stamp timestamp")
    new = {r["file_name"] for r in feed_ops.new_snapshots(feed_ops.parse_feed(raw), stored).collect()}
    # ok-am is stored already; ok-lower-pm is 13:20; midnight has an empty list.
    assert new == {"ok-lower-pm", "ok-24h", "entries"}


def test_first_file_per_stamp_by_name_or_arrival(spark):
    body = DOCS["ok-am"]
    early = dt.datetime(2024, 3, 15, 1, 21, tzinfo=dt.timezone.utc)
    late = dt.datetime(2024, 3, 16, 0, 0, tzinfo=dt.timezone.utc)
    raw = spark.createDataFrame([("b-file", body, early), ("a-file", body, late)], FEED_FILES)
    parsed = feed_ops.parse_feed(raw)
    by_name = feed_ops.first_file_per_stamp(parsed).collect()
    by_arrival = feed_ops.first_file_per_stamp(parsed, by_arrival=True).collect()
    assert [r["file_name"] for r in by_name] == ["a-file"]
    assert [r["file_name"] for r in by_arrival] == ["b-file"]
