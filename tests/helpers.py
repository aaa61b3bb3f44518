"""Builders of small topic records for tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from sensorwatch.settings import RECORD_SCHEMA

BASE = datetime(2025, 4, 17, 22, 41, 12, tzinfo=timezone.utc)


def event(**changes):
    """A valid event of a greenhouse sensor; ``changes`` replace envelope members."""
    payload = {"sensor_id": "fern-7", "location": "north bay", "temperature_c": 18.5, "humidity_pct": 71.25}
    payload.update(changes.pop("payload_changes", {}))
    ev = {
        "event_id": "9f-0001",
        "key": "fern-7",
        "event_time": "2025-04-17T22:41:12Z",
        "emitted_at": "2025-04-17T22:41:12Z",
        "schema_version": 1,
        "payload": payload,
    }
    ev.update(changes)
    return ev


def encode(obj) -> bytes:
    return json.dumps(obj).encode("utf-8")


def records_df(spark, values, start=BASE, step_seconds=1, partition=0):
    """Topic records holding ``values`` (bytes or None) at consecutive offsets and arrival times."""
    rows = []
    for i, value in enumerate(values):
        key = b"fern-7"
        rows.append((key, value, partition, i, start + timedelta(seconds=i * step_seconds)))
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def record_rows(spark, rows):
    """Topic records from (key, value, partition, offset, arrival datetime) tuples."""
    return spark.createDataFrame(
        [(k, v, p, o, ts.astimezone(timezone.utc)) for k, v, p, o, ts in rows], RECORD_SCHEMA
    )
