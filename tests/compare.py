"""Helpers that load a tables folder into the plain-Python model and compare Spark results with it."""

from __future__ import annotations

import json
import math
from datetime import datetime

import pyarrow.parquet as pq

from tests.model import Model


def read_rows(folder, name):
    table = pq.read_table(f"{folder}/{name}.parquet")
    return table.to_pylist()


def model_for(folder):
    def naive(rows):
        out = []
        for r in rows:
            r = dict(r)
            for k, v in r.items():
                if isinstance(v, datetime) and v.tzinfo is not None:
                    r[k] = v.replace(tzinfo=None)
            out.append(r)
        return out

    return Model(
        read_rows(folder, "responses"), read_rows(folder, "accounts"),
        naive(read_rows(folder, "stored_transactions")), naive(read_rows(folder, "stored_contracts")),
        naive(read_rows(folder, "stored_contract_items")),
    )


def norm(v):
    if isinstance(v, float):
        # Six decimals: the same instant or price computed along two paths may differ in the last bits.
        return round(v, 6) if not math.isnan(v) else "nan"
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=repr)


def tuples(dicts, cols):
    return sorted((tuple(norm(d[c]) for c in cols) for d in dicts), key=repr)


def same_json(a: str, b) -> bool:
    return json.loads(a) == b
