"""Reference SQL (DuckDB dialect) for the production analytics, used by the tests.

Each statement reads a view ``produccion`` holding the denormalized production star
(the output of ``production_star``). Measures are cast back to the exact DECIMAL they
were parsed to and summed exactly, as the DataFrame queries do.
"""

PRODUCTION_FACTS = """
f AS (SELECT id_provincia, nombre_provincia, region, id_tipo_cultivo, nombre_tipo_cultivo,
        CAST(sup_plantada_ha AS DECIMAL(24,6)) AS plantada, CAST(sup_cosechada_ha AS DECIMAL(24,6)) AS cosechada,
        CAST(produccion_tm AS DECIMAL(24,6)) AS produccion, CAST(ventas_tm AS DECIMAL(24,6)) AS ventas
      FROM produccion)"""


def _ratio(a: str, b: str) -> str:
    return f"CASE WHEN {b} <> 0 THEN CAST({a} AS DOUBLE) / CAST({b} AS DOUBLE) END"


_SUMS = "sum(plantada) AS plantada, sum(cosechada) AS cosechada, sum(produccion) AS produccion, sum(ventas) AS ventas"

PRODUCTION_BY_REGION_SQL = "WITH " + PRODUCTION_FACTS + f""",
l AS (
  SELECT 0 AS nivel, region, id_provincia, max(nombre_provincia) AS nombre_provincia, {_SUMS}
  FROM f GROUP BY region, id_provincia
  UNION ALL SELECT 1, region, NULL, NULL, {_SUMS} FROM f GROUP BY region
  UNION ALL SELECT 2, NULL, NULL, NULL, {_SUMS} FROM f)
SELECT CAST(nivel AS INT) AS nivel, region, id_provincia, nombre_provincia, CAST(plantada AS DOUBLE) AS plantada,
  CAST(cosechada AS DOUBLE) AS cosechada, CAST(produccion AS DOUBLE) AS produccion, CAST(ventas AS DOUBLE) AS ventas,
  {_ratio('produccion', 'cosechada')} AS rendimiento, {_ratio('ventas', 'produccion')} AS vendido
FROM l"""

PRODUCTION_BY_CROP_TYPE_SQL = "WITH " + PRODUCTION_FACTS + f"""
SELECT id_tipo_cultivo, max(nombre_tipo_cultivo) AS nombre_tipo_cultivo, count(*) AS filas,
  CAST(sum(produccion) AS DOUBLE) AS produccion, CAST(sum(plantada) AS DOUBLE) AS plantada,
  CAST(sum(cosechada) AS DOUBLE) AS cosechada, {_ratio('sum(cosechada)', 'sum(plantada)')} AS ratio_cosecha
FROM f GROUP BY id_tipo_cultivo"""

PROVINCE_YIELD_RANKING_SQL = "WITH " + PRODUCTION_FACTS + f""",
g AS (SELECT id_provincia, max(region) AS region, max(nombre_provincia) AS nombre_provincia,
        sum(produccion) AS produccion, sum(cosechada) AS cosechada
      FROM f WHERE produccion IS NOT NULL AND cosechada IS NOT NULL GROUP BY id_provincia),
r AS (SELECT *, {_ratio('produccion', 'cosechada')} AS rendimiento FROM g)
SELECT region, id_provincia, nombre_provincia, CAST(produccion AS DOUBLE) AS produccion,
  CAST(cosechada AS DOUBLE) AS cosechada, rendimiento,
  CAST(row_number() OVER (PARTITION BY region ORDER BY rendimiento DESC NULLS LAST, id_provincia) AS INT) AS rango
FROM r"""

HARVEST_GAP_BY_PROVINCE_SQL = "WITH " + PRODUCTION_FACTS + f""",
g AS (SELECT id_provincia, max(region) AS region, max(nombre_provincia) AS nombre_provincia,
        sum(plantada) AS plantada, sum(cosechada) AS cosechada
      FROM f WHERE plantada IS NOT NULL AND cosechada IS NOT NULL GROUP BY id_provincia)
SELECT id_provincia, region, nombre_provincia, CAST(plantada AS DOUBLE) AS plantada,
  CAST(cosechada AS DOUBLE) AS cosechada, CAST(plantada - cosechada AS DOUBLE) AS brecha_ha,
  {_ratio('plantada - cosechada', 'plantada')} AS brecha_pct
FROM g"""

PROVINCE_CROP_PIVOT_SQL = "WITH " + PRODUCTION_FACTS + """
SELECT id_provincia, max(region) AS region, max(nombre_provincia) AS nombre_provincia,
  CAST(sum(produccion) FILTER (WHERE nombre_tipo_cultivo = 'Solo') AS DOUBLE) AS solo,
  CAST(sum(produccion) FILTER (WHERE nombre_tipo_cultivo = 'Asociado') AS DOUBLE) AS asociado,
  CAST(sum(produccion) FILTER (WHERE nombre_tipo_cultivo IS NULL OR nombre_tipo_cultivo NOT IN ('Solo', 'Asociado'))
       AS DOUBLE) AS otros,
  CAST(sum(produccion) AS DOUBLE) AS total
FROM f GROUP BY id_provincia"""

CROP_SHARE_BY_REGION_SQL = "WITH " + PRODUCTION_FACTS + f""",
g AS (SELECT region, id_tipo_cultivo, max(nombre_tipo_cultivo) AS nombre_tipo_cultivo, sum(produccion) AS produccion,
        sum(plantada) AS plantada FROM f GROUP BY region, id_tipo_cultivo),
r AS (SELECT region, sum(produccion) AS rp, sum(plantada) AS rq FROM g GROUP BY region)
SELECT g.region, id_tipo_cultivo, nombre_tipo_cultivo, CAST(produccion AS DOUBLE) AS produccion,
  CAST(plantada AS DOUBLE) AS plantada, CAST(rp AS DOUBLE) AS region_produccion, CAST(rq AS DOUBLE) AS region_plantada,
  {_ratio('produccion', 'rp')} AS share_produccion, {_ratio('plantada', 'rq')} AS share_plantada
FROM g JOIN r ON g.region IS NOT DISTINCT FROM r.region"""
