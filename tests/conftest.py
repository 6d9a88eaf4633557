"""Shared fixtures: a local Spark session, survey folders and a frame comparator."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from pointgrid.session import build_session
from pointgrid.sources.tables import SCHEMAS, table_path

SURVEY_TABLES = tuple(SCHEMAS)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def survey(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[8]", shuffle_partitions=8,
                      extra={"spark.ui.showConsoleProgress": "false",
                             "spark.sql.shuffle.partitions": "8"})
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pointgrid-test-ck-"))
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return survey("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return survey("sf0.001")


def duck(root: str, sql: str) -> pd.DataFrame:
    """Run `sql` in DuckDB with every survey table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SURVEY_TABLES:
        p = table_path(root, t)
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if v is pd.NaT:
        return None
    if isinstance(v, (pd.Timestamp, datetime.datetime, datetime.date)):
        t = pd.Timestamp(v)
        return t.tz_convert(None) if t.tzinfo is not None else t
    return v


def _comparable(frame: pd.DataFrame, cols) -> pd.DataFrame:
    """Each column as Int64 (integers), float64 (other numbers, None as NaN) or text."""
    out = {}
    for c in cols:
        col = frame[c]
        if pd.api.types.is_bool_dtype(col) or (pd.api.types.is_object_dtype(col) and col.map(
                lambda v: isinstance(v, (bool, np.bool_))).any()):
            out[c] = col.map(lambda v: None if _norm(v) is None else str(bool(v)))
        elif pd.api.types.is_integer_dtype(col):
            out[c] = col.astype("Int64")
        elif pd.api.types.is_numeric_dtype(col):
            out[c] = pd.to_numeric(col, errors="coerce").astype("float64")
        else:
            out[c] = col.map(lambda v: None if _norm(v) is None else str(_norm(v)))
    return pd.DataFrame(out, index=frame.index)


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-6,
                     ignore: tuple = ()) -> None:
    """Multiset equality of two frames with tolerance on floats.

    Both frames are sorted by their text and integer columns and then by their other
    numbers rounded to four places, so keys decide the pairing; rows are then compared
    column by column (integers and text exactly, floats within tolerance).
    """
    cols = [c for c in got.columns if c not in ignore]
    assert set(cols) <= set(want.columns), f"missing columns {set(cols) - set(want.columns)}"
    assert len(got) == len(want), f"row counts differ: got {len(got)}, want {len(want)}"
    g = _comparable(got.reset_index(drop=True), cols)
    w = _comparable(want.reset_index(drop=True), cols)
    integer = [c for c in cols if g[c].dtype == "Int64" and w[c].dtype == "Int64"]
    for c in cols:
        if c not in integer and {str(g[c].dtype), str(w[c].dtype)} <= {"float64", "Int64"}:
            g[c], w[c] = g[c].astype("float64"), w[c].astype("float64")
    numeric = [c for c in cols if str(g[c].dtype) == "float64" and str(w[c].dtype) == "float64"]
    text = [c for c in cols if c not in numeric and c not in integer]
    for c in text:
        g[c] = g[c].map(lambda v: None if v is None or v is pd.NA else str(v))
        w[c] = w[c].map(lambda v: None if v is None or v is pd.NA else str(v))

    def order(frame):
        if not cols:
            return frame
        keys = {}
        for c in text:
            keys[c] = frame[c].fillna("")
            keys[c + "\t"] = frame[c].isna()
        for c in integer:
            keys[c] = frame[c]
        for c in numeric:
            keys[c] = frame[c].round(4).fillna(-np.inf)
        by = [k for c in text for k in (c + "\t", c)] + integer + numeric
        idx = pd.DataFrame(keys).sort_values(by, kind="mergesort").index
        return frame.loc[idx].reset_index(drop=True)

    g, w = order(g), order(w)

    def first_bad(c, bad):
        return f"{c}: {g[c][bad].iloc[0]!r} != {w[c][bad].iloc[0]!r} in row {g[bad].iloc[0].to_dict()}"

    for c in text:
        bad = ~((g[c] == w[c]) | (g[c].isna() & w[c].isna()))
        assert not bad.any(), first_bad(c, bad)
    for c in integer:
        bad = ~((g[c] == w[c]).fillna(False) | (g[c].isna() & w[c].isna()))
        assert not bad.any(), first_bad(c, bad)
    for c in numeric:
        x, y = g[c].to_numpy(), w[c].to_numpy()
        same = np.isclose(x, y, rtol=rtol, atol=atol) | (np.isnan(x) & np.isnan(y))
        assert same.all(), first_bad(c, pd.Series(~same))
