"""Comparing job results with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def data_dir(sf: str) -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(sql: str, folder: str) -> pd.DataFrame:
    """Run `sql` with every table of `folder` registered as a view of its name."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NaT:
        return None
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    """Rows of `df` in `columns` order, nulls as None, sorted."""
    out = [tuple(_norm(v) for v in r) for r in df[columns].astype(object).itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def same_rows(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-9) -> tuple[bool, str]:
    """Whether two results hold the same multiset of rows, floats to `rel`."""
    cols = list(want.columns)
    if sorted(got.columns) != sorted(cols):
        return False, f"columns differ: {list(got.columns)} vs {cols}"
    if len(got) != len(want):
        return False, f"row counts differ: {len(got)} vs {len(want)}"
    floats = [c for c in cols if pd.api.types.is_float_dtype(want[c])]
    keyed = [c for c in cols if c not in floats]
    got = got.copy()
    for c in keyed:
        if pd.api.types.is_float_dtype(got[c]):
            got[c] = got[c].astype("Int64")
    g = rows(got, keyed + floats)
    w = rows(want, keyed + floats)
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if not (x is None and y is None):
                        return False, f"{a} vs {b}"
                elif not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                    return False, f"{a} vs {b}"
            elif x != y:
                return False, f"{a} vs {b}"
    return True, ""
