"""Reference SQL (DuckDB) for line periods, router swaps, device survival and near codes."""

from lineledger.plans.stored_sql import SNAPSHOT_GMM_SQL, SNAPSHOT_KRTV_SQL

_HELD = """brand_ds, customer_id, service_id, phone_nm, daily, billing_type, service_type, tariff_ds, SERVICE_ID_SEMANTIC, ACCOUNT_ID_SEMANTIC,
  WORKORDER_ID, PROVISIONING_CODE, REMOTE_ID, TERRITORYOWNER, GESCAL37, FOOTPRINT_OWNER, FOOTPRINT_RANK, ROUTER_MODEL_ID, ROUTER_MODEL_ALIAS,
  ROUTER_MODEL_WIFI_TYPE, PROVCODE_ID_ROUTER, REMOTE_ID_ROUTER, DECO_MODEL, DEVICE_TYPE, DEVICE_TYPE2"""

#: A first load fills the histories with every row of the snapshots.
LINE_HISTORY_PERIODS_SQL = f"""
WITH h AS (SELECT 'GMM' AS FAMILY, * FROM ({SNAPSHOT_GMM_SQL}) UNION ALL SELECT 'KRTV', * FROM ({SNAPSHOT_KRTV_SQL})),
n AS (
  SELECT *, date_diff('month', DATE '2000-01-01', MES) - row_number() OVER (PARTITION BY FAMILY, PK, {_HELD} ORDER BY MES) AS run
  FROM h WHERE PK IS NOT NULL)
SELECT FAMILY, PK, min(MES) AS FROM_MES, max(MES) AS TO_MES, count(*) AS MONTHS, {_HELD}
FROM n GROUP BY FAMILY, PK, run, {_HELD}
"""

DEVICE_SWAP_AUDIT_SQL = """
WITH days AS (
  SELECT service_id, CAST(date_trunc('month', data_day_dt) AS DATE) AS mes, data_day_dt, min(upper(provcode_id)) AS code
  FROM port_readings WHERE data_day_dt IS NOT NULL AND service_id IS NOT NULL AND provcode_id IS NOT NULL GROUP BY ALL),
monthly AS (SELECT service_id, mes, arg_max(code, data_day_dt) AS code FROM days GROUP BY ALL),
swaps AS (
  SELECT b.service_id, a.mes AS prev_mes, b.mes, a.code AS prev_code, b.code
  FROM monthly b ASOF JOIN monthly a ON a.service_id = b.service_id AND a.mes < b.mes WHERE a.code != b.code)
SELECT service_id AS SERVICE_ID, prev_mes AS PREV_MES, mes AS MES, prev_code AS PREV_PROVCODE_ID, code AS PROVCODE_ID,
  EXISTS (FROM swap_orders o WHERE o.service_id = s.service_id AND upper(o.provcode_id) = s.code
          AND o.closed_dt >= s.prev_mes AND o.closed_dt < s.mes + INTERVAL 1 MONTH) AS DOCUMENTED
FROM swaps s
"""

DEVICE_SURVIVAL_SQL = """
WITH seen AS (
  SELECT 'GMM' AS fam, 'CPE' AS kind, router_model_id AS model, upper(provcode_id) AS a, '' AS b, data_day_dt AS day FROM router_gmm WHERE active_router_lg
  UNION ALL SELECT 'KRTV', 'CPE', conexion_data.model, upper(provcode_id), '', data_day_dt FROM router_krtv
  UNION ALL SELECT 'GMM', 'STB', device_data.modelName, customer_id, upper(brand_ds), data_day_dt FROM tv_gmm
  UNION ALL SELECT 'KRTV', 'STB', deco_model, customer_id, upper(brand_ds), data_day_dt FROM tv_krtv),
lives AS (
  SELECT fam, kind, model, date_diff('month', min(day), max(day)) + 1 AS life, max(day) < DATE '2024-12-01' AS lost
  FROM seen WHERE day BETWEEN '2024-09-01' AND '2024-12-31' AND model IS NOT NULL AND a IS NOT NULL AND b IS NOT NULL
  GROUP BY fam, kind, model, a, b),
longest AS (SELECT fam, kind, model, max(life) AS life FROM lives GROUP BY ALL),
ages AS (SELECT fam, kind, model, unnest(range(1, life + 1)) AS age FROM longest),
risks AS (
  SELECT fam, kind, model, age, count(*) FILTER (life >= age) AS at_risk, count(*) FILTER (life = age AND lost) AS gone
  FROM ages JOIN lives USING (fam, kind, model) GROUP BY ALL)
SELECT fam AS FAMILY, kind AS DEVICE_TYPE, model AS MODEL, age AS AGE, at_risk AS AT_RISK, gone AS LOST,
  product(1 - gone / at_risk) OVER (PARTITION BY fam, kind, model ORDER BY age) AS SURVIVAL
FROM risks
"""

#: Compares all pairs, so it suits small tables only.
NEAR_CODE_MATCHES_SQL = """
WITH s AS (
  SELECT DISTINCT service_id, customer_id, upper(fix_access.provisioning_code) AS code FROM services
  WHERE service_type = 'FIX' AND kpi = 'eop' AND period >= '2024-09-01' AND fix_access.provisioning_code IS NOT NULL),
r AS (
  SELECT customer_id, upper(provcode_id) AS code FROM router_gmm WHERE active_router_lg AND data_day_dt >= '2024-09-01' AND provcode_id IS NOT NULL
  UNION SELECT customer_id, upper(provcode_id) FROM router_krtv WHERE data_day_dt >= '2024-09-01' AND provcode_id IS NOT NULL),
a AS (SELECT DISTINCT code FROM s WHERE code NOT IN (SELECT code FROM r)),
b AS (SELECT DISTINCT code FROM r WHERE code NOT IN (SELECT code FROM s)),
near AS (
  SELECT a.code AS x, b.code AS y FROM a JOIN b ON length(a.code) BETWEEN length(b.code) - 1 AND length(b.code) + 1
  WHERE levenshtein(a.code, b.code) = 1)
SELECT s.service_id AS SERVICE_ID, x AS PROVISIONING_CODE, y AS PROVCODE_ID, coalesce(bool_or(s.customer_id = r.customer_id), FALSE) AS SAME_CUSTOMER
FROM near JOIN s ON s.code = x JOIN r ON r.code = y GROUP BY ALL
"""
