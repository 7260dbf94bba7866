"""Every job that has a DuckDB statement returns exactly the statement's rows."""

import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from logosift.plans import jobs
from logosift.plans.oracles import ORACLES
from logosift.streaming import jobs as streaming


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (float, np.floating)):
        return "nan" if math.isnan(v) else round(float(v), 9)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tzinfo") and hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        return ts.tz_convert(None) if ts.tzinfo else ts
    return v


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            path = os.path.join(folder, name)
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_equals_statement(spark, table_root, folder, name):
    root = table_root(folder)
    df = getattr(streaming if name.startswith("stream_") else jobs, name)(spark, root)
    got = _sorted([tuple(_norm(x) for x in r) for r in df.collect()])
    rel = _duck(root).execute(ORACLES[name])
    assert [d[0] for d in rel.description] == df.columns
    want = _sorted([tuple(_norm(x) for x in r) for r in rel.fetchall()])
    if name == "standardize":
        assert len(got) == len(want)
        for g, w in zip(got, want):
            assert g[0] == w[0]
            np.testing.assert_allclose(np.array(g[1]), np.array(w[1]), atol=1e-9)
    else:
        assert got == want
