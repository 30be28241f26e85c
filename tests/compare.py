"""Helpers that compare a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

from conftest import TABLES


def duckdb_result(source_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64().astype("datetime64[us]").astype("int64")
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm_value(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.astype(object).itertuples(index=False, name=None):
        out.append(tuple(None if (not isinstance(x, (list, tuple)) and not hasattr(x, "tolist") and pd.isna(x))
                         else _norm_value(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Spark result equals the expected rows as a multiset (columns by name)."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = _rows(got), _rows(expected)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q, rel) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def assert_same_rows_in_duckdb(spark_df, source_dir: str, sql: str, scratch: str) -> None:
    """Exact multiset equality for large results: Spark writes Parquet, DuckDB diffs it."""
    path = f"{scratch}/result"
    spark_df.write.mode("error").parquet(path)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    con.execute(f"CREATE VIEW expected AS {sql}")
    con.execute(f"CREATE VIEW got AS SELECT * FROM read_parquet('{path}/*.parquet')")
    cols = [r[0] for r in con.execute("DESCRIBE expected").fetchall()]
    got_cols = [r[0] for r in con.execute("DESCRIBE got").fetchall()]
    assert got_cols == cols, (got_cols, cols)
    n_got = con.execute("SELECT count(*) FROM got").fetchone()[0]
    n_exp = con.execute("SELECT count(*) FROM expected").fetchone()[0]
    assert n_got == n_exp, f"row count {n_got} != {n_exp}"
    extra = con.execute(f"SELECT count(*) FROM (SELECT {', '.join(cols)} FROM got EXCEPT ALL "
                        f"SELECT {', '.join(cols)} FROM expected)").fetchone()[0]
    assert extra == 0, f"{extra} rows differ"
