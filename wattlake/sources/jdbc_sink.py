"""Delivering history-table loads to a relational warehouse over JDBC.

Rows are first written to a staging table by Spark's JDBC writer, in parallel
from the executors. One keyed statement then moves them into the target inside a
single transaction, so the target never shows a half-applied load. The staging
table is dropped whether or not the merge succeeds. A failed delivery can simply be
repeated: the merge is keyed, so running it twice leaves the same rows.

Two statement forms are supported: PostgreSQL's ``INSERT ... ON CONFLICT`` and
the standard ``MERGE``. Only the columns in ``update_columns`` are overwritten
on a key match; other columns of an existing row keep their values.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def _ident(name: str) -> str:
    if not name.replace("_", "").replace(".", "").isalnum():
        raise ValueError(f"unsupported identifier {name!r}")
    return name


def merge_statement(
    target: str,
    staging: str,
    keys: list[str] | tuple[str, ...],
    columns: list[str] | tuple[str, ...],
    update_columns: list[str] | tuple[str, ...],
    dialect: str = "postgresql",
) -> str:
    """The statement that upserts ``staging`` into ``target`` on ``keys``."""
    t, s = _ident(target), _ident(staging)
    cols = [_ident(c) for c in columns]
    keys = [_ident(k) for k in keys]
    upd = [_ident(c) for c in update_columns]
    col_list = ", ".join(cols)
    if dialect == "postgresql":
        sets = ", ".join(f"{c} = EXCLUDED.{c}" for c in upd)
        action = f"DO UPDATE SET {sets}" if upd else "DO NOTHING"
        return f"INSERT INTO {t} ({col_list}) SELECT {col_list} FROM {s} ON CONFLICT ({', '.join(keys)}) {action}"
    if dialect == "merge":
        on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
        sets = ", ".join(f"{c} = s.{c}" for c in upd)
        values = ", ".join(f"s.{c}" for c in cols)
        matched = f" WHEN MATCHED THEN UPDATE SET {sets}" if upd else ""
        return (
            f"MERGE INTO {t} t USING {s} s ON {on}{matched} "
            f"WHEN NOT MATCHED THEN INSERT ({col_list}) VALUES ({values})"
        )
    raise ValueError(f"unknown dialect {dialect!r}")


def deliver(
    df: DataFrame,
    url: str,
    target: str,
    keys,
    update_columns,
    properties: dict,
    dialect: str = "postgresql",
) -> None:
    """Stage ``df`` over JDBC and merge it into ``target`` in one transaction."""
    staging = f"{target}_staging_{uuid.uuid4().hex[:8]}"
    df.write.jdbc(url, staging, mode="overwrite", properties=properties)
    sql = merge_statement(target, staging, keys, df.columns, update_columns, dialect)
    jvm = df.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            stmt.executeUpdate(sql)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            stmt.executeUpdate(f"DROP TABLE {_ident(staging)}")
            conn.commit()
    finally:
        conn.close()
