"""Helpers to compare a Spark result with an expected result as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pyarrow as pa


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.12g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _timestamps_to_micros(table: pa.Table) -> pa.Table:
    cols = []
    for col in table.columns:
        if pa.types.is_timestamp(col.type):
            col = col.cast(pa.timestamp("us", tz="UTC")).cast(pa.int64())
        cols.append(col)
    return pa.table(cols, names=table.column_names)


def rows(table: pa.Table) -> Counter:
    table = _timestamps_to_micros(table)
    data = table.to_pylist()
    return Counter(tuple(_norm(r[c]) for c in table.column_names) for r in data)


def spark_rows(df) -> Counter:
    return rows(df.toArrow())


def assert_same(actual: Counter, expected: Counter, label: str = "") -> None:
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"{label}: {sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
