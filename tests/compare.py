"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for file in os.listdir(folder):
        name, kind = os.path.splitext(file)
        if kind == ".parquet":
            path = os.path.join(folder, file, "*.parquet" if os.path.isdir(os.path.join(folder, file)) else "")
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path.rstrip('/')}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is not None else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except Exception:
            return v
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(x) for x in r) for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def _eq(a, b, tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)))
    if hasattr(a, "to_pydatetime") or hasattr(b, "to_pydatetime"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def flatten(sdf):
    """Spark DataFrame to pandas with struct fields as parent_child columns."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import StructType

    cols = []
    for f in sdf.schema.fields:
        if isinstance(f.dataType, StructType):
            cols += [F.col(f"{f.name}.{c.name}").alias(f"{f.name}_{c.name}") for c in f.dataType.fields]
        else:
            cols.append(F.col(f.name))
    return sdf.select(*cols).toPandas()


def flatten_pandas(df: pd.DataFrame) -> pd.DataFrame:
    """DuckDB struct columns (dicts) to parent_child columns."""
    out = {}
    for c in df.columns:
        sample = next((v for v in df[c] if v is not None), None)
        if isinstance(sample, dict):
            for k in sample:
                out[f"{c}_{k}"] = [None if v is None else v.get(k) for v in df[c]]
        else:
            out[c] = list(df[c])
    return pd.DataFrame(out, columns=list(out)) if out else df


def assert_same(sdf, folder: str, sql: str) -> None:
    got = flatten(sdf)
    want = flatten_pandas(duck(folder, sql))
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = _rows(got), _rows(want)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    bad = [(x, y) for x, y in zip(g, w) if not all(_eq(a, b) for a, b in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
