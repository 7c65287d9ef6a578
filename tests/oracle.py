"""Helpers that run a SQL statement with DuckDB and compare it with a Spark result.

The Spark result is written to Parquet and both sides are compared inside DuckDB as
multisets (``EXCEPT ALL`` both ways), so large results never pass through Python.
Doubles are compared to 10 decimal places.
"""

from __future__ import annotations

import glob
import os
import tempfile
import uuid

import duckdb


def duck_connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with every ``<name>.parquet`` of the folder as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _projection(con, relation: str) -> str:
    cols = con.execute(f"DESCRIBE SELECT * FROM {relation}").fetchall()
    parts = []
    for name, typ, *_ in cols:
        q = f'"{name}"'
        if typ in ("DOUBLE", "FLOAT"):
            parts.append(f"round({q}, 10) AS {q}")
        elif "TIME ZONE" in typ:
            parts.append(f"CAST({q} AS TIMESTAMP) AS {q}")
        else:
            parts.append(q)
    return ", ".join(parts)


def compare(df, tables_dir: str, sql: str, con=None) -> tuple[bool, str]:
    """True when the Spark frame and the statement give the same multiset of rows and the
    same column names; otherwise a short description of the difference."""
    con = con or duck_connect(tables_dir)
    out = os.path.join(tempfile.gettempdir(), f"tessera-cmp-{uuid.uuid4().hex[:12]}")
    df.write.parquet(out)
    tag = uuid.uuid4().hex[:8]
    s, o = f"s_{tag}", f"o_{tag}"
    con.execute(f"CREATE TEMP VIEW {s} AS SELECT * FROM read_parquet('{out}/*.parquet')")
    con.execute(f"CREATE TEMP TABLE {o} AS {sql}")
    scols = [r[0] for r in con.execute(f"DESCRIBE SELECT * FROM {s}").fetchall()]
    ocols = [r[0] for r in con.execute(f"DESCRIBE SELECT * FROM {o}").fetchall()]
    if [c.lower() for c in scols] != [c.lower() for c in ocols]:
        return False, f"columns differ: spark={scols} sql={ocols}"
    ps, po = _projection(con, s), _projection(con, o)
    only_s = con.execute(f"SELECT count(*) FROM (SELECT {ps} FROM {s} EXCEPT ALL SELECT {po} FROM {o})").fetchone()[0]
    only_o = con.execute(f"SELECT count(*) FROM (SELECT {po} FROM {o} EXCEPT ALL SELECT {ps} FROM {s})").fetchone()[0]
    n_s = con.execute(f"SELECT count(*) FROM {s}").fetchone()[0]
    n_o = con.execute(f"SELECT count(*) FROM {o}").fetchone()[0]
    if only_s == 0 and only_o == 0:
        return True, f"{n_s} rows equal"
    ex_s = con.execute(f"SELECT {ps} FROM {s} EXCEPT ALL SELECT {po} FROM {o} LIMIT 3").fetchall()
    ex_o = con.execute(f"SELECT {po} FROM {o} EXCEPT ALL SELECT {ps} FROM {s} LIMIT 3").fetchall()
    return False, (f"spark={n_s} sql={n_o} rows; {only_s} only in spark, e.g. {ex_s}; "
                   f"{only_o} only in sql, e.g. {ex_o}")
