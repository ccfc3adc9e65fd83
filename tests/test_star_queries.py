"""Product and production analytics compared with reference SQL over the loaded stars."""

from __future__ import annotations

import os

import pytest

from mazorca.plans import product_star, production, production_sql, production_star
from mazorca.plans.common import source
from tests.conftest import SOURCE_TABLES, assert_same_rows
PRODUCTION_CASES = [
    ("production_by_region", production.production_by_region_of, production_sql.PRODUCTION_BY_REGION_SQL),
    ("production_by_crop_type", production.production_by_crop_type_of, production_sql.PRODUCTION_BY_CROP_TYPE_SQL),
    ("province_yield_ranking", production.province_yield_ranking_of, production_sql.PROVINCE_YIELD_RANKING_SQL),
    ("harvest_gap_by_province", production.harvest_gap_by_province_of, production_sql.HARVEST_GAP_BY_PROVINCE_SQL),
    ("province_crop_pivot", production.province_crop_pivot_of, production_sql.PROVINCE_CROP_PIVOT_SQL),
    ("crop_share_by_region", production.crop_share_by_region_of, production_sql.CROP_SHARE_BY_REGION_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def stars(request, spark, data_root):
    import duckdb

    base = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    lp = source(spark, base, "lineas_productos")
    lq = source(spark, base, "lineas_produccion")
    con.register("productos", product_star.product_facts(lp).select(*product_star.FACT_COLUMNS).toPandas())
    con.register("produccion", production_star.production_facts(lq).select(*production_star.FACT_COLUMNS).toPandas())
    yield spark, base, lp, lq, con
    con.close()


def _compare(con, sql, df):
    cur = con.execute(sql)
    assert [d[0] for d in cur.description] == df.columns
    assert_same_rows(df, cur.fetchall())


@pytest.mark.parametrize("name,query,sql", PRODUCTION_CASES, ids=[c[0] for c in PRODUCTION_CASES])
def test_production_queries(stars, name, query, sql):
    _, _, _, lq, con = stars
    _compare(con, sql, query(lq))
