"""Reference SQL (DuckDB dialect) for the export-feed queries, used by the test suite.

Each constant states in plain SQL what the matching DataFrame query returns, over views
named like the source tables. Amounts are summed as DECIMAL and cast to DOUBLE last,
as the DataFrame queries do.
"""

_MEASURE = ("coalesce(CASE WHEN regexp_full_match(replace(trim({c}), '.', ''), '[0-9]+(,[0-9]+)?') "
            "THEN CAST(replace(replace(trim({c}), '.', ''), ',', '.') AS DECIMAL(24,6)) END, 0)")

_MONTH = ("list_position(['enero','febrero','marzo','abril','mayo','junio','julio','agosto',"
          "'septiembre','octubre','noviembre','diciembre'], lower({m}))")

PARSED_EXPORTS_SQL = f"""
parsed AS (
  SELECT *, coalesce(id_pais, 0) AS pais, {_MEASURE.format(c='peso')} AS peso_v, {_MEASURE.format(c='fob')} AS fob_v
  FROM exportaciones_pais)"""

CURRENT_EXPORTS_SQL = PARSED_EXPORTS_SQL + """,
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id_exportacion ORDER BY recibido DESC, fob_v DESC, peso_v DESC,
      pais DESC, id_periodo DESC, archivo DESC, id_pais DESC NULLS LAST, peso DESC NULLS LAST, fob DESC NULLS LAST) AS rn
    FROM parsed) WHERE rn = 1)"""

CURRENT_MONTHLY_SQL = CURRENT_EXPORTS_SQL + f""",
per AS (SELECT id_periodo AS pid, CAST(anio AS INT) AS anio, {_MONTH.format(m='mes')} AS mes FROM periodos),
cm AS (
  SELECT c.*, p.anio, p.mes, make_date(p.anio, p.mes, 1) AS mes_inicio, p.anio * 12 + p.mes - 1 AS mes_idx
  FROM cur c JOIN per p ON c.id_periodo = p.pid WHERE p.mes > 0),
mc AS (
  SELECT pais, anio, mes, mes_inicio, mes_idx, sum(fob_v) AS fob_s, sum(peso_v) AS peso_s, count(*) AS filas
  FROM cm GROUP BY ALL)"""

TOP_DESTINATIONS_SQL = "WITH " + CURRENT_EXPORTS_SQL + """,
agg AS (SELECT pais, sum(peso_v) AS peso_s, sum(fob_v) AS fob_s FROM cur GROUP BY pais),
tot AS (SELECT sum(fob_s) AS t FROM agg),
r AS (SELECT *, row_number() OVER (ORDER BY fob_s DESC, pais ASC) AS rango FROM agg)
SELECT CAST(rango AS INT) AS rango, pais AS id_pais, p.nombre_pais, CAST(peso_s AS DOUBLE) AS peso_total,
  CAST(fob_s AS DOUBLE) AS fob_total,
  CASE WHEN CAST(tot.t AS DOUBLE) <> 0 THEN CAST(fob_s AS DOUBLE) / CAST(tot.t AS DOUBLE) END AS share
FROM r CROSS JOIN tot LEFT JOIN paises p ON p.id_pais = r.pais WHERE rango <= 10"""

PARETO_DESTINATIONS_SQL = "WITH " + CURRENT_EXPORTS_SQL + """,
agg AS (SELECT pais, sum(fob_v) AS fob_s FROM cur GROUP BY pais),
r AS (SELECT *, row_number() OVER (ORDER BY fob_s DESC, pais ASC) AS rango,
        sum(fob_s) OVER (ORDER BY fob_s DESC, pais ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
        sum(fob_s) OVER () AS total FROM agg)
SELECT CAST(rango AS INT) AS rango, pais AS id_pais, CAST(fob_s AS DOUBLE) AS fob_total,
  CAST(fob_s AS DOUBLE) / CAST(total AS DOUBLE) AS share, CAST(cum AS DOUBLE) / CAST(total AS DOUBLE) AS share_acumulada
FROM r WHERE total <> 0 AND CAST(cum - fob_s AS DOUBLE) / CAST(total AS DOUBLE) < 0.8"""

TOP_DESTINATION_PER_MONTH_SQL = "WITH " + CURRENT_MONTHLY_SQL + """,
r AS (SELECT *, row_number() OVER (PARTITION BY mes_idx ORDER BY fob_s DESC, pais ASC) AS rn,
        sum(fob_s) OVER (PARTITION BY mes_idx) AS ms FROM mc)
SELECT mes_inicio, pais AS id_pais, CAST(fob_s AS DOUBLE) AS fob_pais, CAST(ms AS DOUBLE) AS fob_mes,
  CASE WHEN ms <> 0 THEN CAST(fob_s AS DOUBLE) / CAST(ms AS DOUBLE) END AS share
FROM r WHERE rn = 1"""

COUNTRY_RANK_MOVERS_SQL = "WITH " + CURRENT_MONTHLY_SQL + """,
y AS (SELECT pais, anio, sum(fob_s) AS f FROM mc GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY anio ORDER BY f DESC, pais ASC) AS INT) AS rango FROM y)
SELECT r.anio, r.pais AS id_pais, CAST(r.f AS DOUBLE) AS fob_total, r.rango, p.rango AS rango_anterior,
  CAST(p.rango - r.rango AS INT) AS cambio
FROM r LEFT JOIN r p ON p.pais = r.pais AND p.anio = r.anio - 1"""

DESTINATION_CONCENTRATION_SQL = "WITH " + CURRENT_MONTHLY_SQL + """,
s AS (SELECT *, sum(fob_s) OVER (PARTITION BY mes_idx) AS ms,
        row_number() OVER (PARTITION BY mes_idx ORDER BY fob_s DESC, pais ASC) AS rn FROM mc),
s2 AS (SELECT *, CASE WHEN ms <> 0 THEN CAST(fob_s AS DOUBLE) / CAST(ms AS DOUBLE) END AS sh FROM s)
SELECT mes_inicio, CAST(sum(CASE WHEN fob_s > 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_paises,
  CASE WHEN max(ms) <> 0 THEN sum(sh * sh) END AS hhi, CASE WHEN max(ms) <> 0 THEN max(sh) END AS top1,
  CASE WHEN max(ms) <> 0 THEN sum(CASE WHEN rn <= 5 THEN sh END) END AS top5
FROM s2 GROUP BY mes_inicio"""

MONTHLY_EXPORT_TREND_SQL = "WITH " + CURRENT_MONTHLY_SQL + """,
t AS (SELECT mes_inicio, mes_idx, sum(peso_s) AS p, sum(fob_s) AS f FROM mc GROUP BY ALL)
SELECT t.mes_inicio, CAST(t.p AS DOUBLE) AS peso_total, CAST(t.f AS DOUBLE) AS fob_total,
  CASE WHEN t.p <> 0 THEN CAST(t.f AS DOUBLE) / CAST(t.p AS DOUBLE) END AS valor_unitario,
  CASE WHEN a.f <> 0 THEN CAST(t.f AS DOUBLE) / CAST(a.f AS DOUBLE) - 1 END AS var_mes,
  CASE WHEN b.f <> 0 THEN CAST(t.f AS DOUBLE) / CAST(b.f AS DOUBLE) - 1 END AS var_anio
FROM t LEFT JOIN t a ON a.mes_idx = t.mes_idx - 1 LEFT JOIN t b ON b.mes_idx = t.mes_idx - 12"""

COUNTRY_YOY_GROWTH_SQL = "WITH " + CURRENT_MONTHLY_SQL + """,
y AS (SELECT pais, anio, sum(fob_s) AS f, sum(peso_s) AS p FROM mc GROUP BY ALL)
SELECT y.pais AS id_pais, y.anio, CAST(y.f AS DOUBLE) AS fob_total, CAST(y.p AS DOUBLE) AS peso_total,
  CAST(a.f AS DOUBLE) AS fob_anterior,
  CASE WHEN a.f <> 0 THEN CAST(y.f AS DOUBLE) / CAST(a.f AS DOUBLE) - 1 END AS crecimiento
FROM y LEFT JOIN y a ON a.pais = y.pais AND a.anio = y.anio - 1"""

COUNTRY_UNIT_VALUE_SQL = "WITH " + CURRENT_MONTHLY_SQL + """
SELECT pais AS id_pais, anio, CAST(sum(peso_v) AS DOUBLE) AS peso_total, CAST(sum(fob_v) AS DOUBLE) AS fob_total,
  CAST(count(*) FILTER (WHERE peso_v = 0) AS BIGINT) AS filas_sin_peso,
  CASE WHEN sum(peso_v) <> 0 THEN CAST(coalesce(sum(fob_v) FILTER (WHERE peso_v > 0), 0) AS DOUBLE)
    / CAST(sum(peso_v) AS DOUBLE) END AS valor_unitario
FROM cm WHERE mes > 0 GROUP BY pais, anio"""

CUMULATIVE_YTD_EXPORTS_SQL = "WITH " + CURRENT_MONTHLY_SQL + """
SELECT pais AS id_pais, anio, mes, CAST(fob_s AS DOUBLE) AS fob_mes, CAST(peso_s AS DOUBLE) AS peso_mes,
  CAST(sum(fob_s) OVER (PARTITION BY pais, anio ORDER BY mes) AS DOUBLE) AS fob_acumulado,
  CAST(sum(peso_s) OVER (PARTITION BY pais, anio ORDER BY mes) AS DOUBLE) AS peso_acumulado
FROM mc"""

ROLLING_THREE_MONTH_EXPORTS_SQL = "WITH " + CURRENT_MONTHLY_SQL + """
SELECT a.pais AS id_pais, a.mes_inicio, CAST(a.fob_s AS DOUBLE) AS fob_mes, CAST(sum(b.fob_s) AS DOUBLE) AS fob_3m,
  CAST(count(*) AS INT) AS meses_con_datos
FROM mc a JOIN mc b ON a.pais = b.pais AND b.mes_idx BETWEEN a.mes_idx - 2 AND a.mes_idx
GROUP BY a.pais, a.mes_inicio, a.fob_s"""

MONTH_OF_YEAR_SEASONALITY_SQL = "WITH " + CURRENT_MONTHLY_SQL + """,
f AS (SELECT anio, mes, sum(fob_s) AS f FROM mc GROUP BY ALL),
s AS (SELECT mes, count(*) AS anios, CAST(sum(f) AS DOUBLE) / count(*) AS fob_medio FROM f GROUP BY mes)
SELECT CAST(mes AS INT) AS mes, CAST(anios AS BIGINT) AS anios, fob_medio,
  CASE WHEN avg(fob_medio) OVER () <> 0 THEN fob_medio / avg(fob_medio) OVER () END AS indice FROM s"""

COUNTRY_MONTH_PIVOT_SQL = "WITH " + CURRENT_MONTHLY_SQL + """
SELECT pais AS id_pais, anio,
""" + ",\n".join(f"  CAST(sum(fob_s) FILTER (WHERE mes = {i}) AS DOUBLE) AS m{i:02d}" for i in range(1, 13)) + """,
  CAST(sum(fob_s) AS DOUBLE) AS total
FROM mc GROUP BY pais, anio"""

EXPORT_ROLLUP_YEAR_MONTH_COUNTRY_SQL = "WITH " + CURRENT_MONTHLY_SQL + """,
l0 AS (SELECT anio, mes, pais, sum(fob_s) AS f, sum(peso_s) AS p, sum(filas) AS n FROM mc GROUP BY ALL)
SELECT 0 AS nivel, anio, mes, pais AS id_pais, CAST(f AS DOUBLE) AS fob_total, CAST(p AS DOUBLE) AS peso_total,
  CAST(n AS BIGINT) AS filas FROM l0
UNION ALL SELECT 1, anio, mes, NULL, CAST(sum(f) AS DOUBLE), CAST(sum(p) AS DOUBLE), CAST(sum(n) AS BIGINT) FROM l0 GROUP BY anio, mes
UNION ALL SELECT 2, anio, NULL, NULL, CAST(sum(f) AS DOUBLE), CAST(sum(p) AS DOUBLE), CAST(sum(n) AS BIGINT) FROM l0 GROUP BY anio
UNION ALL SELECT 3, NULL, NULL, NULL, CAST(sum(f) AS DOUBLE), CAST(sum(p) AS DOUBLE), CAST(sum(n) AS BIGINT) FROM l0"""

NEW_AND_LOST_DESTINATIONS_SQL = "WITH " + CURRENT_MONTHLY_SQL.replace(
    "FROM cur c JOIN per p", "FROM (SELECT * FROM cur WHERE id_pais IS NOT NULL) c JOIN per p") + """,
months AS (SELECT DISTINCT mes_idx FROM mc),
act AS (SELECT pais, mes_idx FROM mc WHERE fob_s > 0),
res AS (
  SELECT a.mes_idx, a.pais, 'nuevo' AS estado FROM act a
    WHERE NOT EXISTS (SELECT 1 FROM act b WHERE b.pais = a.pais AND b.mes_idx = a.mes_idx - 1)
  UNION ALL
  SELECT a.mes_idx + 1, a.pais, 'perdido' FROM act a
    WHERE a.mes_idx + 1 IN (SELECT mes_idx FROM months)
      AND NOT EXISTS (SELECT 1 FROM act b WHERE b.pais = a.pais AND b.mes_idx = a.mes_idx + 1))
SELECT make_date(CAST(floor(mes_idx / 12) AS INT), CAST(mes_idx % 12 + 1 AS INT), 1) AS mes_inicio,
  pais AS id_pais, estado FROM res"""

EXPORT_STREAKS_SQL = "WITH " + CURRENT_MONTHLY_SQL + """,
a AS (SELECT pais, mes_idx, mes_inicio, mes_idx - row_number() OVER (PARTITION BY pais ORDER BY mes_idx) AS g
      FROM mc WHERE fob_s > 0),
r AS (SELECT pais, g, count(*) AS n, min(mes_inicio) AS inicio, max(mes_inicio) AS fin FROM a GROUP BY pais, g),
b AS (SELECT *, row_number() OVER (PARTITION BY pais ORDER BY n DESC, inicio ASC) AS rn FROM r)
SELECT pais AS id_pais, CAST(n AS INT) AS racha_meses, inicio, fin FROM b WHERE rn = 1"""

FIRST_LAST_EXPORT_BY_COUNTRY_SQL = "WITH " + CURRENT_MONTHLY_SQL + """
SELECT mc.pais AS id_pais, p.nombre_pais, min(mes_inicio) AS primer_mes, max(mes_inicio) AS ultimo_mes,
  CAST(count(*) AS BIGINT) AS meses_activos, CAST(sum(fob_s) AS DOUBLE) AS fob_total
FROM mc LEFT JOIN paises p ON p.id_pais = mc.pais GROUP BY mc.pais, p.nombre_pais"""

INACTIVE_DESTINATIONS_SQL = "WITH " + CURRENT_MONTHLY_SQL + """,
last AS (SELECT id_pais, max(mes_idx) AS l FROM cm WHERE mes > 0 GROUP BY id_pais),
newest AS (SELECT max(mes_idx) AS n FROM cm WHERE mes > 0)
SELECT p.id_pais, p.nombre_pais,
  CASE WHEN l IS NOT NULL THEN make_date(CAST(floor(l / 12) AS INT), CAST(l % 12 + 1 AS INT), 1) END AS ultimo_mes
FROM paises p LEFT JOIN last ON last.id_pais = p.id_pais CROSS JOIN newest
WHERE l IS NULL OR l <= newest.n - 12"""

LATE_ARRIVING_EXPORTS_SQL = "WITH " + PARSED_EXPORTS_SQL + f""",
per AS (SELECT id_periodo AS pid, CAST(anio AS INT) AS anio, {_MONTH.format(m='mes')} AS mes FROM periodos),
r AS (SELECT x.*, p.anio, p.mes,
        CAST((year(recibido) * 12 + month(recibido)) - (p.anio * 12 + p.mes) AS INT) AS retraso
      FROM parsed x JOIN per p ON x.id_periodo = p.pid WHERE p.mes > 0)
SELECT anio, CAST(mes AS INT) AS mes, CAST(count(*) AS BIGINT) AS filas,
  CAST(count(*) FILTER (WHERE retraso > 1) AS BIGINT) AS filas_tardias,
  CAST(coalesce(sum(fob_v) FILTER (WHERE retraso > 1), 0) AS DOUBLE) AS fob_tardio, max(retraso) AS retraso_max
FROM r GROUP BY anio, mes"""

_VALID = "coalesce(regexp_full_match(replace(trim({c}), '.', ''), '[0-9]+(,[0-9]+)?'), false)"

_VALIDITY = f"""
v AS (
  SELECT e.*, CASE
    WHEN e.id_pais IS NULL THEN 'pais_nulo'
    WHEN p.id_pais IS NULL THEN 'pais_desconocido'
    WHEN t.id_periodo IS NULL THEN 'periodo_desconocido'
    WHEN NOT {_VALID.format(c='e.peso')} THEN 'peso_invalido'
    WHEN NOT {_VALID.format(c='e.fob')} THEN 'fob_invalido' END AS motivo
  FROM exportaciones_pais e LEFT JOIN paises p ON p.id_pais = e.id_pais
  LEFT JOIN periodos t ON t.id_periodo = e.id_periodo)"""

EXPORT_FILE_LOAD_SUMMARY_SQL = "WITH " + _VALIDITY + f"""
SELECT archivo, min(recibido) AS recibido, CAST(count(*) AS BIGINT) AS filas,
  CAST(count(DISTINCT id_exportacion) AS BIGINT) AS ids_distintos, CAST(count(motivo) AS BIGINT) AS filas_invalidas,
  CAST(sum(CASE WHEN {_VALID.format(c='fob')} THEN CAST(replace(replace(trim(fob), '.', ''), ',', '.') AS DECIMAL(24,6))
    ELSE 0 END) AS DOUBLE) AS fob_total
FROM v GROUP BY archivo"""

EXPORT_ROW_QUARANTINE_SQL = "WITH " + _VALIDITY + """
SELECT id_exportacion, archivo, recibido, motivo FROM v WHERE motivo IS NOT NULL"""

EXPORT_MEASURE_PARSE_AUDIT_SQL = """
WITH l AS (SELECT 'peso' AS columna, peso AS x FROM exportaciones_pais
           UNION ALL SELECT 'fob', fob FROM exportaciones_pais),
c AS (SELECT columna, CASE WHEN x IS NULL THEN 'nulo' WHEN trim(x) = '' THEN 'vacio'
        WHEN regexp_full_match(trim(x), '[0-9]+(,[0-9]+)?') THEN 'decimal'
        WHEN regexp_full_match(trim(x), '[0-9]{1,3}(\\.[0-9]{3})+(,[0-9]+)?') THEN 'miles' ELSE 'texto' END AS clase FROM l)
SELECT columna, clase, CAST(count(*) AS BIGINT) AS filas,
  count(*) / (SELECT count(*) FROM exportaciones_pais) AS fraccion FROM c GROUP BY ALL"""

DUPLICATE_EXPORT_ROWS_SQL = """
SELECT id_exportacion, id_pais, id_periodo, peso, fob, archivo, recibido, CAST(count(*) AS BIGINT) AS copias
FROM exportaciones_pais GROUP BY ALL HAVING count(*) >= 2"""

CONFLICTING_EXPORT_VERSIONS_SQL = """
WITH v AS (SELECT id_exportacion, count(*) AS versiones FROM
           (SELECT DISTINCT id_exportacion, id_pais, id_periodo, peso, fob FROM exportaciones_pais) GROUP BY 1)
SELECT e.id_exportacion, CAST(max(v.versiones) AS BIGINT) AS versiones, CAST(count(DISTINCT archivo) AS BIGINT) AS entregas,
  min(recibido) AS primera_llegada, max(recibido) AS ultima_llegada
FROM exportaciones_pais e JOIN v ON v.id_exportacion = e.id_exportacion WHERE v.versiones >= 2
GROUP BY e.id_exportacion"""

EXPORT_TOTALS_AS_KNOWN_SQL = "WITH " + PARSED_EXPORTS_SQL + """,
t AS (SELECT DISTINCT recibido AS conocido_en FROM exportaciones_pais),
k AS (SELECT t.conocido_en, x.* FROM t JOIN parsed x ON x.recibido <= t.conocido_en),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY conocido_en, id_exportacion ORDER BY recibido DESC,
        fob_v DESC, peso_v DESC) AS rn FROM k) WHERE rn = 1)
SELECT conocido_en, id_periodo, CAST(sum(fob_v) AS DOUBLE) AS fob_total, CAST(sum(peso_v) AS DOUBLE) AS peso_total,
  CAST(count(*) AS BIGINT) AS filas FROM w GROUP BY conocido_en, id_periodo"""

APPROX_HEAVY_HITTER_DESTINATIONS_SQL = """
WITH c AS (SELECT coalesce(id_pais, 0) AS id_pais, count(*) AS n FROM exportaciones_pais GROUP BY 1)
SELECT id_pais, CAST(n AS DOUBLE) AS filas_aprox, n / (SELECT sum(n) FROM c) AS share_aprox
FROM c WHERE n / (SELECT sum(n) FROM c) >= 0.05"""

COUNTRY_EXPORT_STAR_SQL = "WITH " + PARSED_EXPORTS_SQL + """
SELECT x.id_exportacion, x.pais AS id_pais, x.id_periodo, CAST(x.peso_v AS DOUBLE) AS peso_t_miles,
  CAST(x.fob_v AS DOUBLE) AS fob_usd_miles, p.nombre_pais, t.mes AS descripcion
FROM parsed x LEFT JOIN paises p ON p.id_pais = x.pais LEFT JOIN periodos t ON t.id_periodo = x.id_periodo"""

COUNTRY_EXPORT_UPSERT_SQL = "WITH " + CURRENT_EXPORTS_SQL + """
SELECT id_exportacion, pais AS id_pais, id_periodo, CAST(peso_v AS DOUBLE) AS peso_t_miles,
  CAST(fob_v AS DOUBLE) AS fob_usd_miles, archivo, recibido FROM cur"""

STREAM_COUNTRY_MONTH_TOTALS_SQL = "WITH " + CURRENT_EXPORTS_SQL + """
SELECT pais AS id_pais, id_periodo, CAST(sum(fob_v) AS DOUBLE) AS fob_total, CAST(sum(peso_v) AS DOUBLE) AS peso_total,
  CAST(count(*) AS BIGINT) AS filas FROM cur GROUP BY pais, id_periodo"""

STREAM_EXPORT_DEDUP_SQL = """
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id_exportacion
  ORDER BY recibido ASC, archivo ASC NULLS FIRST, peso ASC NULLS FIRST, fob ASC NULLS FIRST,
    id_pais ASC NULLS FIRST, id_periodo ASC NULLS FIRST) AS rn
  FROM exportaciones_pais) WHERE rn = 1"""

EXPORT_ANOMALY_FLAGS_SQL = "WITH " + CURRENT_MONTHLY_SQL + """,
xs AS (SELECT pais, anio, mes, CAST(fob_s AS DOUBLE) AS x FROM mc),
med AS (SELECT pais, median(x) AS mediana FROM xs GROUP BY pais HAVING count(*) >= 12),
dev AS (SELECT xs.*, med.mediana, abs(xs.x - med.mediana) AS d FROM xs JOIN med USING (pais)),
mad AS (SELECT pais, median(d) AS mad FROM dev GROUP BY pais),
z AS (SELECT dev.*, mad.mad, (x - mediana) / (1.4826 * mad.mad) AS z FROM dev JOIN mad USING (pais) WHERE mad.mad > 0)
SELECT pais AS id_pais, CAST(anio AS INT) AS anio, CAST(mes AS INT) AS mes, x AS fob_mes, mediana, mad, z
FROM z WHERE abs(z) > 3.5"""

# Every feed row counts, copies included; a row's watermark is the latest arrival strictly
# before its own, minus 180 days.
STREAM_PERIOD_TOTALS_WITH_WATERMARK_SQL = "WITH " + PARSED_EXPORTS_SQL + f""",
per AS (SELECT id_periodo AS pid, make_date(CAST(anio AS INT), {_MONTH.format(m='mes')}, 1) AS mes_inicio
        FROM periodos WHERE {_MONTH.format(m='mes')} > 0 AND anio BETWEEN 1 AND 9999),
times AS (SELECT recibido, lag(recibido) OVER (ORDER BY recibido) AS prev
          FROM (SELECT DISTINCT recibido FROM exportaciones_pais)),
r AS (SELECT p.mes_inicio, x.fob_v,
        coalesce(CAST(p.mes_inicio AS TIMESTAMP) < t.prev - INTERVAL 180 DAY, false) AS late
      FROM parsed x JOIN per p ON x.id_periodo = p.pid JOIN times t ON x.recibido = t.recibido)
SELECT mes_inicio, count(*) FILTER (WHERE NOT late) AS aceptadas, count(*) FILTER (WHERE late) AS descartadas,
  CAST(coalesce(sum(fob_v) FILTER (WHERE NOT late), 0) AS DOUBLE) AS fob_aceptado
FROM r GROUP BY mes_inicio"""
