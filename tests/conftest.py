"""Shared fixtures: a local Spark session, the test tables and a DuckDB view over them."""

from __future__ import annotations

import math
import os
import datetime as dt
import decimal

import pytest


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    from mazorca.session import build_session

    s = build_session("local[4]", shuffle_partitions=8)
    yield s
    s.stop()


SOURCE_TABLES = ["paises", "periodos", "exportaciones_pais", "lineas_precios", "lineas_productos",
                 "lineas_produccion"]


def duck_for(base_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(sf01):
    con = duck_for(sf01)
    yield con
    con.close()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x)) if isinstance(x, float) else (1, str(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, duck_rows, float_cols_round: int = 6):
    """Compare a Spark result with DuckDB rows as multisets, floats within 1e-9."""
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"

    def rk(row):
        return tuple("" if x is None else (f"{x:.{float_cols_round}g}" if isinstance(x, float) else str(x)) for x in row)

    got.sort(key=rk)
    exp.sort(key=rk)
    bad = [(g, e) for g, e in zip(got, exp) if not _close(g, e)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
