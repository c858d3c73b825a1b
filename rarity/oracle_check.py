"""Compare a query's DataFrame with reference SQL evaluated by DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os

from pyspark.sql import DataFrame


def duckdb_rows(sql: str, base: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def normalise(rows, digits: int = 9) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=repr)


def compare(df: DataFrame, sql: str, base: str, digits: int = 9) -> tuple[bool, str]:
    """(equal, message): rows compared as multisets, floats to ``digits`` decimals."""
    cols, want = duckdb_rows(sql, base)
    got = df.select(*cols).collect()
    a, b = normalise(got, digits), normalise(want, digits)
    if a == b:
        return True, f"{len(a)} rows equal"
    sa, sb = set(a), set(b)
    return False, f"spark {len(a)} rows, sql {len(b)} rows; only spark {sorted(sa - sb, key=repr)[:3]}; only sql {sorted(sb - sa, key=repr)[:3]}"
