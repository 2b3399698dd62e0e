"""Builders of small message tables for the tests."""

from __future__ import annotations

import datetime as dt

from driftline.sources.tables import MESSAGE_SCHEMA

BASE = dt.datetime(2025, 3, 5, 10, 0, 0, tzinfo=dt.timezone.utc)


def messages(spark, rows):
    """``rows``: (service, value) or (service, value, seconds after BASE); offsets are assigned in order."""
    out = []
    for i, r in enumerate(rows):
        service, value = r[0], r[1]
        secs = r[2] if len(r) > 2 else i
        out.append((service, None, value, f"{service}_log", 0, 1000 + i, BASE + dt.timedelta(seconds=secs)))
    return spark.createDataFrame(out, MESSAGE_SCHEMA)


def as_set(df, round_to=6):
    def norm(v):
        return round(v, round_to) if isinstance(v, float) else v
    return {tuple(norm(x) for x in r) for r in df.collect()}
