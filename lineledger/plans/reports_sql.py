"""Reference SQL (DuckDB) for the reports, for the standard scenario.

Start 2024-09-01, run date 2024-12-18.  Each constant reads views named after
the source tables and the stored staging and snapshot tables, and states, independently of the DataFrame plans, what the
report of the same name returns; the tests compare the two.
"""

from lineledger.plans.stored_sql import (
    DECODERS_GMM_SQL,
    DECODERS_KRTV_SQL,
    ROUTERS_GMM_SQL,
    SERVICE_ROUTERS_GMM_SQL,
    SERVICE_ROUTERS_KRTV_SQL,
    SNAPSHOT_GMM_SQL,
    SNAPSHOT_KRTV_SQL,
)

_BOTH_SNAPSHOTS = f"""
G AS ({SNAPSHOT_GMM_SQL}),
K AS ({SNAPSHOT_KRTV_SQL}),
S AS (SELECT 'GMM' AS FAMILY, * FROM G UNION ALL SELECT 'KRTV' AS FAMILY, * FROM K)
"""

_DAY = "strptime(CAST(fecha_datos AS VARCHAR), '%Y%m%d')::DATE"

_QUALIFYING = f"""
QB AS (
  SELECT CASE WHEN brand_ds IN ('YOIGO','MASMOVIL','GUUK','PEPEPEHONE','OPERADORES','LLAMAYA') THEN 'GMM' ELSE 'KRTV' END AS FAMILY,
         *,
         CAST(date_trunc('month', {_DAY}) AS DATE) AS MES,
         brand_ds || customer_id || service_id || phone_nm AS PK
  FROM customer_base
  WHERE {_DAY} BETWEEN DATE '2024-09-01' AND DATE '2024-12-18'
    AND daily = TRUE AND billing_type = 'POSTPAID' AND service_type = 'BROADBAND'
    AND brand_ds IN ('YOIGO','MASMOVIL','GUUK','PEPEPEHONE','OPERADORES','LLAMAYA',
                     'VIRGIN','R','EUSKALTEL','RACC','TELECABLE')
)
"""

_FIXED_SERVICES = """
FS AS (SELECT * FROM services WHERE service_type = 'FIX' AND kpi = 'eop' AND period >= DATE '2024-09-01')
"""

_SIGHTINGS = """
RS AS (
  SELECT 'GMM' AS FAMILY, data_day_dt, provcode_id, customer_id, router_model_id AS model FROM router_gmm
  UNION ALL
  SELECT 'KRTV' AS FAMILY, data_day_dt, provcode_id, customer_id, conexion_data.model AS model FROM router_krtv
)
"""

DEVICE_COVERAGE_MONTHLY_SQL = f"""
WITH {_BOTH_SNAPSHOTS}
SELECT FAMILY, brand_ds AS BRAND_DS, MES, count(*) AS LINES,
  count(*) FILTER (WHERE DEVICE_TYPE = 'CPE') AS WITH_CPE,
  count(*) FILTER (WHERE DEVICE_TYPE2 = 'STB') AS WITH_STB,
  count(*) FILTER (WHERE DEVICE_TYPE = 'CPE' AND DEVICE_TYPE2 = 'STB') AS WITH_BOTH,
  count(*) FILTER (WHERE DEVICE_TYPE IS NULL AND DEVICE_TYPE2 IS NULL) AS WITH_NONE
FROM S GROUP BY FAMILY, brand_ds, MES
"""

LINES_WITHOUT_DEVICES_SQL = f"""
WITH {_BOTH_SNAPSHOTS}
SELECT FAMILY, PK, brand_ds, customer_id, service_id, phone_nm, fecha_datos
FROM S WHERE MES = DATE '2024-12-01' AND DEVICE_TYPE IS NULL AND DEVICE_TYPE2 IS NULL
"""

LINE_MONTH_MOVEMENTS_SQL = f"""
WITH {_BOTH_SNAPSHOTS},
P AS (SELECT DISTINCT FAMILY, brand_ds AS BRAND_DS, PK, MES FROM S WHERE PK IS NOT NULL),
M AS (SELECT DISTINCT FAMILY, BRAND_DS, MES FROM P
      UNION SELECT DISTINCT FAMILY, BRAND_DS, CAST(MES + INTERVAL 1 MONTH AS DATE) FROM P),
C AS (
  SELECT M.FAMILY, M.BRAND_DS, M.MES,
    (SELECT count(*) FROM P a WHERE a.FAMILY = M.FAMILY AND a.BRAND_DS = M.BRAND_DS AND a.MES = M.MES
       AND NOT EXISTS (SELECT 1 FROM P b WHERE b.FAMILY = a.FAMILY AND b.PK = a.PK
                       AND b.MES = CAST(M.MES - INTERVAL 1 MONTH AS DATE))) AS NEW,
    (SELECT count(*) FROM P a WHERE a.FAMILY = M.FAMILY AND a.BRAND_DS = M.BRAND_DS
       AND a.MES = CAST(M.MES - INTERVAL 1 MONTH AS DATE)
       AND NOT EXISTS (SELECT 1 FROM P b WHERE b.FAMILY = a.FAMILY AND b.PK = a.PK AND b.MES = M.MES)) AS LOST,
    (SELECT count(*) FROM P a WHERE a.FAMILY = M.FAMILY AND a.BRAND_DS = M.BRAND_DS AND a.MES = M.MES
       AND EXISTS (SELECT 1 FROM P b WHERE b.FAMILY = a.FAMILY AND b.PK = a.PK
                   AND b.MES = CAST(M.MES - INTERVAL 1 MONTH AS DATE))) AS KEPT
  FROM M WHERE M.MES BETWEEN DATE '2024-10-01' AND DATE '2024-12-01'
)
SELECT * FROM C WHERE NEW + LOST + KEPT > 0
"""

LINE_TENURE_SQL = f"""
WITH {_BOTH_SNAPSHOTS}
SELECT FAMILY, PK, min(MES) AS FIRST_MES, max(MES) AS LAST_MES, count(DISTINCT MES) AS MONTHS
FROM S WHERE PK IS NOT NULL GROUP BY FAMILY, PK
"""

TOP_ROUTER_MODELS_SQL = f"""
WITH {_BOTH_SNAPSHOTS},
C AS (SELECT FAMILY, brand_ds AS BRAND_DS, MES, ROUTER_MODEL_ID, count(*) AS LINES
      FROM S WHERE ROUTER_MODEL_ID IS NOT NULL GROUP BY ALL)
SELECT FAMILY, BRAND_DS, MES, CAST(RANK AS INTEGER) AS RANK, ROUTER_MODEL_ID, LINES FROM (
  SELECT *, row_number() OVER (PARTITION BY FAMILY, BRAND_DS, MES
                               ORDER BY LINES DESC, ROUTER_MODEL_ID COLLATE "C" ASC) AS RANK FROM C)
WHERE RANK <= 3
"""

FOOTPRINT_OWNER_MIX_SQL = f"""
WITH {_BOTH_SNAPSHOTS}
SELECT MES, FOOTPRINT_OWNER, count(*) AS LINES FROM S GROUP BY MES, FOOTPRINT_OWNER
"""

LINES_LOST_ROUTER_SQL = f"""
WITH L AS (SELECT DISTINCT PK, MES, PROVISIONING_CODE FROM ({SNAPSHOT_GMM_SQL})
           WHERE PK IS NOT NULL AND PROVISIONING_CODE IS NOT NULL),
RM AS (SELECT DISTINCT upper(provcode_id) AS code, CAST(date_trunc('month', data_day_dt) AS DATE) AS MES
       FROM router_gmm WHERE active_router_lg = TRUE AND provcode_id IS NOT NULL),
F AS (SELECT L.PK, L.MES, L.PROVISIONING_CODE,
             EXISTS (SELECT 1 FROM RM WHERE RM.code = upper(L.PROVISIONING_CODE) AND RM.MES = L.MES) AS has_router
      FROM L)
SELECT cur.PK, cur.MES, cur.PROVISIONING_CODE
FROM F cur JOIN F prev ON prev.PK = cur.PK AND prev.MES = CAST(cur.MES - INTERVAL 1 MONTH AS DATE)
WHERE prev.has_router AND NOT cur.has_router
  AND cur.MES BETWEEN DATE '2024-10-01' AND DATE '2024-12-01'
"""

LINES_LOST_DECODER_SQL = f"""
WITH L AS (SELECT DISTINCT customer_id AS CUSTOMER_ID, brand_ds AS BRAND_DS, MES FROM ({SNAPSHOT_GMM_SQL})
           WHERE customer_id IS NOT NULL AND brand_ds IS NOT NULL),
D AS (SELECT DISTINCT customer_id AS CUSTOMER_ID, brand_ds AS BRAND_DS,
             CAST(date_trunc('month', data_day_dt) AS DATE) AS MES
      FROM tv_gmm WHERE device_data.modelName IS NOT NULL AND data_day_dt <= DATE '2024-12-18'
        AND customer_id IS NOT NULL AND brand_ds IS NOT NULL)
SELECT cur.CUSTOMER_ID, cur.BRAND_DS, cur.MES
FROM L cur JOIN L prev ON prev.CUSTOMER_ID = cur.CUSTOMER_ID AND prev.BRAND_DS = cur.BRAND_DS
  AND prev.MES = CAST(cur.MES - INTERVAL 1 MONTH AS DATE)
WHERE cur.MES BETWEEN DATE '2024-10-01' AND DATE '2024-12-01'
  AND EXISTS (SELECT 1 FROM D WHERE D.CUSTOMER_ID = cur.CUSTOMER_ID AND D.BRAND_DS = cur.BRAND_DS AND D.MES = prev.MES)
  AND NOT EXISTS (SELECT 1 FROM D WHERE D.CUSTOMER_ID = cur.CUSTOMER_ID AND D.BRAND_DS = cur.BRAND_DS AND D.MES = cur.MES)
"""

SERVICES_WITHOUT_ROUTER_SQL = f"""
SELECT DISTINCT 'GMM' AS FAMILY, BRAND_DS, CUSTOMER_ID, SERVICE_ID_SEMANTIC, PROVISIONING_CODE
FROM ({SERVICE_ROUTERS_GMM_SQL}) WHERE PROVCODE_ID_ROUTER IS NULL
UNION
SELECT DISTINCT 'KRTV' AS FAMILY, BRAND_DS, CUSTOMER_ID, SERVICE_ID_SEMANTIC, PROVISIONING_CODE
FROM ({SERVICE_ROUTERS_KRTV_SQL}) WHERE PROVCODE_ID_ROUTER IS NULL
"""

ORPHAN_ROUTERS_SQL = f"""
WITH {_FIXED_SERVICES}
SELECT PROVCODE_ID, count(DISTINCT MES) AS MONTHS FROM ({ROUTERS_GMM_SQL}) R
WHERE PROVCODE_ID IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM FS WHERE upper(FS.fix_access.provisioning_code) = upper(R.PROVCODE_ID))
GROUP BY PROVCODE_ID
"""

SHARED_PHONE_SERVICES_SQL = f"""
WITH {_FIXED_SERVICES}
SELECT brand_ds AS BRAND_DS, customer_id AS CUSTOMER_ID, phone_nm AS PHONE_NM,
       count(DISTINCT service_id) AS SERVICES
FROM FS WHERE phone_nm IS NOT NULL GROUP BY ALL HAVING count(DISTINCT service_id) > 1
"""

CUSTOMERS_MULTI_DECODER_SQL = f"""
SELECT FAMILY, customer_id, brand_ds, count(DISTINCT DECO_MODEL) AS MODELS FROM (
  SELECT 'GMM' AS FAMILY, * FROM ({DECODERS_GMM_SQL}) UNION ALL SELECT 'KRTV' AS FAMILY, * FROM ({DECODERS_KRTV_SQL})
) GROUP BY ALL HAVING count(DISTINCT DECO_MODEL) >= 2
"""

DECODER_WITHOUT_BASE_SQL = f"""
WITH {_QUALIFYING}
SELECT DISTINCT D.customer_id, D.brand_ds FROM ({DECODERS_GMM_SQL}) D
WHERE NOT EXISTS (SELECT 1 FROM QB WHERE QB.FAMILY = 'GMM' AND QB.customer_id = D.customer_id
                  AND QB.brand_ds = D.brand_ds)
"""

ROUTER_ACTIVITY_MONTHLY_SQL = """
SELECT provcode_id AS PROVCODE_ID, CAST(date_trunc('month', data_day_dt) AS DATE) AS MES,
  count(DISTINCT data_day_dt) AS DAYS_SEEN,
  count(DISTINCT CASE WHEN active_router_lg THEN data_day_dt END) AS ACTIVE_DAYS
FROM router_gmm WHERE data_day_dt >= DATE '2024-09-01' GROUP BY ALL
"""

ROUTER_FIRST_LAST_SEEN_SQL = f"""
WITH {_SIGHTINGS}
SELECT FAMILY, provcode_id AS PROVCODE_ID, min(data_day_dt) AS FIRST_DT, max(data_day_dt) AS LAST_DT,
       count(DISTINCT customer_id) AS CUSTOMERS
FROM RS WHERE provcode_id IS NOT NULL GROUP BY ALL
"""

ROUTERS_MULTI_MODEL_SQL = f"""
WITH {_SIGHTINGS}
SELECT FAMILY, provcode_id AS PROVCODE_ID, count(DISTINCT model) AS MODELS,
       min(data_day_dt) AS FIRST_DT, max(data_day_dt) AS LAST_DT
FROM RS WHERE data_day_dt >= DATE '2024-09-01' AND provcode_id IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT model) >= 2
"""

CASE_ONLY_CODE_MATCHES_SQL = f"""
WITH {_FIXED_SERVICES},
R AS (SELECT provcode_id FROM router_gmm WHERE data_day_dt >= DATE '2024-09-01' AND active_router_lg = TRUE)
SELECT DISTINCT service_id AS SERVICE_ID, fix_access.provisioning_code AS PROVISIONING_CODE FROM FS
WHERE fix_access.provisioning_code IS NOT NULL
  AND EXISTS (SELECT 1 FROM R WHERE upper(R.provcode_id) = upper(FS.fix_access.provisioning_code))
  AND NOT EXISTS (SELECT 1 FROM R WHERE R.provcode_id = FS.fix_access.provisioning_code)
"""

TARIFF_CHANGES_SQL = f"""
WITH {_QUALIFYING}
SELECT FAMILY, PK, MES, count(DISTINCT tariff_ds) AS TARIFFS FROM QB
WHERE PK IS NOT NULL GROUP BY ALL HAVING count(DISTINCT tariff_ds) >= 2
"""

BASE_DAILY_COUNTS_SQL = f"""
WITH {_QUALIFYING}
SELECT FAMILY, brand_ds AS BRAND_DS, {_DAY} AS DAY, count(*) AS ROWS, count(DISTINCT PK) AS LINES
FROM QB GROUP BY ALL
"""

NULL_PK_LINES_SQL = f"""
WITH {_QUALIFYING}
SELECT FAMILY, MES, count(*) AS NULL_PK_ROWS,
       count(DISTINCT (coalesce(customer_id, '<null>'), customer_id IS NULL, coalesce(service_id, '<null>'),
                       service_id IS NULL, coalesce(phone_nm, '<null>'), phone_nm IS NULL)) AS NULL_PK_DISTINCT
FROM QB WHERE PK IS NULL GROUP BY ALL
"""

PK_COLLISIONS_SQL = f"""
WITH {_QUALIFYING}
SELECT PK, count(DISTINCT (brand_ds, customer_id, service_id, phone_nm)) AS TUPLES FROM QB
WHERE PK IS NOT NULL GROUP BY PK HAVING count(DISTINCT (brand_ds, customer_id, service_id, phone_nm)) > 1
"""

LATE_BASE_ROWS_SQL = f"""
WITH V AS (SELECT try_strptime(CAST(fecha_datos AS VARCHAR), '%Y%m%d')::DATE AS d, load_ts FROM customer_base
           WHERE regexp_full_match(CAST(fecha_datos AS VARCHAR), '[0-9]{{8}}'))
SELECT CAST(date_trunc('month', d) AS DATE) AS MES, count(*) AS ROWS,
       count(*) FILTER (WHERE load_ts >= date_trunc('month', d) + INTERVAL 1 MONTH) AS LATE_ROWS
FROM V WHERE d IS NOT NULL GROUP BY ALL
"""

BRAND_LIST_CHECK_SQL = """
SELECT brand_ds AS BRAND_DS, count(*) AS ROWS FROM customer_base
WHERE brand_ds IS NULL OR brand_ds NOT IN ('YOIGO','MASMOVIL','GUUK','PEPEPEHONE','OPERADORES','LLAMAYA',
                                          'VIRGIN','R','EUSKALTEL','RACC','TELECABLE')
GROUP BY brand_ds
"""

TELEMETRY_REPEATS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS SOURCE, (SELECT count(*) FROM {t}) AS ROWS, (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS DISTINCT_ROWS"
    for t in ("customer_base", "services", "router_gmm", "router_krtv", "tv_gmm", "tv_krtv")
)

VALIDATE_SOURCES_SQL = f"""
WITH {_FIXED_SERVICES}
SELECT 'customer_base' AS SOURCE, 'fecha_datos_null' AS CHECK_NAME,
       (SELECT count(*) FROM customer_base WHERE fecha_datos IS NULL) AS BAD_ROWS
UNION ALL
SELECT 'customer_base', 'fecha_datos_invalid',
       (SELECT count(*) FROM customer_base WHERE fecha_datos IS NOT NULL
          AND (NOT regexp_full_match(CAST(fecha_datos AS VARCHAR), '[0-9]{{8}}')
               OR try_strptime(CAST(fecha_datos AS VARCHAR), '%Y%m%d') IS NULL))
UNION ALL
SELECT 'services', 'service_id_not_integer',
       (SELECT count(*) FROM FS WHERE service_id IS NOT NULL
          AND (NOT regexp_full_match(service_id, '[+-]?[0-9]+') OR try_cast(service_id AS BIGINT) IS NULL))
UNION ALL
SELECT 'services', 'account_id_not_integer',
       (SELECT count(*) FROM FS WHERE account_id IS NOT NULL
          AND (NOT regexp_full_match(account_id, '[+-]?[0-9]+') OR try_cast(account_id AS BIGINT) IS NULL))
"""

READ_BASE_SHARDS_SQL = "SELECT * FROM customer_base"

FAMILY_SNAPSHOTS_COMBINED_SQL = f"""
WITH G AS ({SNAPSHOT_GMM_SQL}), K AS ({SNAPSHOT_KRTV_SQL})
SELECT *, 'GMM' AS FAMILY FROM G UNION ALL SELECT *, 'KRTV' AS FAMILY FROM K
"""

CURRENT_MONTH_SLICE_SQL = f"SELECT * FROM ({SNAPSHOT_GMM_SQL}) WHERE MES = DATE '2024-12-01'"

LOAD_AUDIT_SQL = f"""
SELECT 'GMM' AS FAMILY, (SELECT count(*) FROM ({SNAPSHOT_GMM_SQL}) WHERE MES = DATE '2024-12-01') AS REGISTROS_INSERTADOS,
       DATE '2024-09-01' AS PERIODO_INICIO, DATE '2024-12-18' AS PERIODO_FIN
UNION ALL
SELECT 'KRTV', (SELECT count(*) FROM ({SNAPSHOT_KRTV_SQL}) WHERE MES = DATE '2024-12-01'),
       DATE '2024-09-01', DATE '2024-12-18'
"""

HISTORY_PARTITION_SIZES_SQL = f"""
WITH {_BOTH_SNAPSHOTS}
SELECT FAMILY, MES, count(*) AS ROWS, count(DISTINCT PK) AS LINES,
       count(*) FILTER (WHERE PK IS NULL) AS NULL_PK_ROWS
FROM S GROUP BY FAMILY, MES
"""
