"""DuckDB SQL over the source tables that the dated equipment jobs are compared with.

It joins every sighting to every line, where the jobs reduce sightings first.
"""

from __future__ import annotations

from lineledger.config import GMM_BRANDS, KRTV_BRANDS

_DAY = "strptime(CAST(fecha_datos AS VARCHAR), '%Y%m%d')::DATE"
_FAMILY = f"CASE WHEN brand_ds IN {GMM_BRANDS} THEN 'GMM' WHEN brand_ds IN {KRTV_BRANDS} THEN 'KRTV' END"

BASE_SERVICES_RECONCILIATION_SQL = f"""
WITH base AS (
  SELECT {_FAMILY} AS fam, brand_ds, customer_id, service_id, date_trunc('month', {_DAY})::DATE AS mes,
         coalesce(daily AND billing_type = 'POSTPAID' AND service_type = 'BROADBAND', FALSE) AS ok
  FROM customer_base
  WHERE fecha_datos BETWEEN 20240901 AND 20241218 AND customer_id IS NOT NULL AND service_id IS NOT NULL
),
b AS (SELECT DISTINCT fam, brand_ds, customer_id, service_id, mes FROM base WHERE ok AND fam IS NOT NULL),
v AS (
  SELECT DISTINCT {_FAMILY} AS fam, brand_ds, customer_id, service_id, period AS mes FROM services
  WHERE service_type = 'FIX' AND kpi = 'eop' AND customer_id IS NOT NULL AND service_id IS NOT NULL
    AND period IN ('2024-09-01', '2024-10-01', '2024-11-01', '2024-12-01') AND {_FAMILY} IS NOT NULL
),
lines AS (SELECT * FROM b UNION SELECT * FROM v),
marked AS (
  SELECT l.*, (SELECT count(*) > 0 FROM b WHERE b = l) AS in_b, (SELECT count(*) > 0 FROM v WHERE v = l) AS in_v,
         EXISTS (SELECT 1 FROM base x WHERE (x.brand_ds, x.customer_id, x.service_id, x.mes) = (l.brand_ds, l.customer_id, l.service_id, l.mes)) AS known
  FROM lines l
)
SELECT fam AS FAMILY, brand_ds AS BRAND_DS, mes AS MES, count(*) FILTER (in_b AND in_v) AS IN_BOTH, count(*) FILTER (NOT in_v) AS ONLY_BASE,
       count(*) FILTER (NOT in_b AND known) AS NOT_QUALIFYING, count(*) FILTER (NOT in_b AND NOT known) AS ABSENT
FROM marked GROUP BY ALL
"""

_ROUTERS = """
  SELECT 'GMM' AS fam, upper(provcode_id) AS code, '' AS access, data_day_dt AS day, router_model_id AS model FROM router_gmm WHERE active_router_lg
  UNION ALL SELECT 'KRTV', upper(provcode_id), upper(IUA), data_day_dt, conexion_data.model FROM router_krtv
"""

ROUTERS_TO_RECOVER_SQL = f"""
WITH r AS ({_ROUTERS}),
s AS (SELECT *, {_FAMILY} AS fam, upper(fix_access.provisioning_code) AS code, upper(fix_access.iua) AS iua FROM services WHERE service_type = 'FIX'),
met AS (
  SELECT s.fam, brand_ds, customer_id, service_id, r.code, period, day FROM s JOIN r
    ON s.fam = r.fam AND s.code = r.code AND (s.fam = 'GMM' OR s.iua = r.access)
  WHERE kpi = 'churn' AND period >= '2024-09-01' AND day >= '2024-09-01'
),
ended AS (SELECT fam, brand_ds, customer_id, service_id, code, max(period) AS churn FROM met GROUP BY ALL)
SELECT e.fam AS FAMILY, e.brand_ds AS BRAND_DS, e.customer_id AS CUSTOMER_ID, e.service_id AS SERVICE_ID, e.code AS PROVCODE_ID, churn AS CHURN_MES,
       max(day) AS LAST_SEEN_DT, count(DISTINCT day) AS DAYS_SEEN
FROM ended e JOIN met m ON (e.fam, e.brand_ds, e.code) = (m.fam, m.brand_ds, m.code)
  AND e.customer_id IS NOT DISTINCT FROM m.customer_id AND e.service_id IS NOT DISTINCT FROM m.service_id
WHERE date_trunc('month', day) > churn AND NOT EXISTS (SELECT 1 FROM s WHERE kpi = 'eop' AND s.code = e.code AND period > churn)
GROUP BY ALL
"""

_LINES = f"""
  SELECT {_FAMILY} AS fam, brand_ds || customer_id || service_id || phone_nm AS pk, date_trunc('month', {_DAY})::DATE AS mes, max({_DAY}) AS snapshot_day,
         min(brand_ds) AS brand_ds, min(customer_id) AS customer_id, min(service_id) AS service_id, min(phone_nm) AS phone_nm
  FROM customer_base
  WHERE fecha_datos BETWEEN 20240901 AND 20241218 AND daily AND billing_type = 'POSTPAID' AND service_type = 'BROADBAND'
  GROUP BY 1, 2, 3 HAVING fam IS NOT NULL AND pk IS NOT NULL
"""

#: Valid where no two lines share a key.
DEVICE_HISTORY_AS_OF_SQL = f"""
WITH lines AS ({_LINES}),
r AS ({_ROUTERS}),
tv AS (
  SELECT 'GMM' AS fam, customer_id, brand_ds, data_day_dt AS day, device_data.modelName AS model FROM tv_gmm
  UNION ALL SELECT 'KRTV', customer_id, brand_ds, data_day_dt, deco_model FROM tv_krtv
),
router AS (
  SELECT l.fam, pk, mes, r.day, r.model, row_number() OVER (PARTITION BY l.fam, pk, mes ORDER BY r.day DESC, r.model) AS nth
  FROM lines l JOIN services s ON s.service_type = 'FIX' AND kpi = 'eop' AND period = mes AND s.customer_id = l.customer_id
      AND s.phone_nm = l.phone_nm AND s.brand_ds = l.brand_ds AND (l.fam = 'GMM' OR s.service_id = l.service_id)
    JOIN r ON r.fam = l.fam AND r.code = upper(fix_access.provisioning_code) AND (l.fam = 'GMM' OR r.access = upper(fix_access.iua))
  WHERE r.model IS NOT NULL AND r.day BETWEEN '2024-09-01' AND snapshot_day
),
deco AS (
  SELECT l.fam, pk, mes, day, model, row_number() OVER (PARTITION BY l.fam, pk, mes ORDER BY day DESC, model) AS nth
  FROM lines l JOIN tv ON tv.fam = l.fam AND tv.customer_id = l.customer_id AND tv.brand_ds = l.brand_ds
  WHERE model IS NOT NULL AND day BETWEEN '2024-09-01' AND snapshot_day
)
SELECT l.fam AS FAMILY, l.pk AS PK, l.mes AS MES, snapshot_day AS SNAPSHOT_DT, r.model AS ROUTER_MODEL_ID, r.day AS ROUTER_SEEN_DT,
       d.model AS DECO_MODEL, d.day AS DECO_SEEN_DT
FROM lines l LEFT JOIN router r ON (r.fam, r.pk, r.mes, r.nth) = (l.fam, l.pk, l.mes, 1)
  LEFT JOIN deco d ON (d.fam, d.pk, d.mes, d.nth) = (l.fam, l.pk, l.mes, 1)
"""
