"""Reference SQL (DuckDB) for the streaming jobs once their input is consumed.

A stream that has consumed its whole input must hold exactly what the batch
job of the same meaning returns, whatever the batch boundaries were.
"""

from lineledger.plans.reports_sql import ROUTER_ACTIVITY_MONTHLY_SQL
from lineledger.plans.stored_sql import (
    DECODERS_GMM_SQL,
    DECODERS_KRTV_SQL,
    LATEST_PER_MONTH_SQL,
    ROUTERS_GMM_SQL,
    SNAPSHOT_GMM_SQL,
)

STREAM_ROUTERS_GMM_SQL = ROUTERS_GMM_SQL

STREAM_DECODERS_SQL = f"""
SELECT 'GMM' AS FAMILY, * FROM ({DECODERS_GMM_SQL})
UNION ALL
SELECT 'KRTV' AS FAMILY, * FROM ({DECODERS_KRTV_SQL})
"""

STREAM_ROUTER_ACTIVITY_SQL = ROUTER_ACTIVITY_MONTHLY_SQL

STREAM_BASE_LATEST_SQL = LATEST_PER_MONTH_SQL

STREAM_HISTORY_UPSERT_SQL = SNAPSHOT_GMM_SQL

STREAM_LATE_QUARANTINE_SQL = """
WITH T AS (
  SELECT *, CASE WHEN regexp_full_match(CAST(fecha_datos AS VARCHAR), '[0-9]{8}')
                 THEN CAST(date_trunc('month', try_strptime(CAST(fecha_datos AS VARCHAR), '%Y%m%d')) AS DATE) END AS MES
  FROM customer_base)
SELECT * FROM T WHERE MES IS NULL OR coalesce(load_ts >= MES + INTERVAL 1 MONTH, FALSE)
"""

_BRANDS = {"GMM": "'YOIGO', 'MASMOVIL', 'GUUK', 'PEPEPEHONE', 'OPERADORES', 'LLAMAYA'", "KRTV": "'VIRGIN', 'R', 'EUSKALTEL', 'RACC', 'TELECABLE'"}

STREAM_SERVICE_MONTH_ROUTERS_SQL = f"""
WITH s AS (
  SELECT DISTINCT CASE WHEN brand_ds IN ({_BRANDS["GMM"]}) THEN 'GMM' ELSE 'KRTV' END AS fam, CAST(date_trunc('month', period) AS DATE) AS mes, brand_ds, customer_id,
    service_id, fix_access.provisioning_code AS code, upper(fix_access.iua) AS access
  FROM services WHERE service_type = 'FIX' AND kpi = 'eop' AND period >= '2024-09-01' AND brand_ds IN ({_BRANDS["GMM"]}, {_BRANDS["KRTV"]})),
r AS (
  SELECT 'GMM' AS fam, date_trunc('month', data_day_dt) AS mes, provcode_id AS code, NULL AS access, router_model_id AS model
  FROM router_gmm WHERE active_router_lg AND data_day_dt >= '2024-09-01'
  UNION SELECT 'KRTV', date_trunc('month', data_day_dt), provcode_id, upper(IUA), conexion_data.model FROM router_krtv WHERE data_day_dt >= '2024-09-01'),
m AS (
  SELECT DISTINCT s.fam, s.mes, brand_ds, customer_id, service_id, s.code, r.code AS router, r.model
  FROM s JOIN r ON r.fam = s.fam AND r.mes = s.mes AND upper(r.code) = upper(s.code) AND (s.fam = 'GMM' OR r.access = s.access))
SELECT fam AS FAMILY, mes AS MES, brand_ds AS BRAND_DS, customer_id AS CUSTOMER_ID, service_id AS SERVICE_ID, code AS PROVISIONING_CODE,
  router AS PROVCODE_ID_ROUTER, model AS ROUTER_MODEL_ID FROM m
UNION ALL
SELECT DISTINCT fam, mes, brand_ds, customer_id, service_id, code, NULL, NULL FROM s
WHERE NOT EXISTS (FROM m WHERE (m.fam, m.mes) = (s.fam, s.mes) AND m.brand_ds IS NOT DISTINCT FROM s.brand_ds AND m.customer_id IS NOT DISTINCT FROM s.customer_id
                  AND m.service_id IS NOT DISTINCT FROM s.service_id AND m.code = s.code)
"""
