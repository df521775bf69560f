"""Reference SQL (DuckDB) for the history scenarios.

The scenarios seed a history with a backfill on 2024-12-10, then refresh,
merge, reload or delete with the snapshot of 2024-12-18.  The SQL spells the
MERGE out as a left join with a match marker plus an anti-joined insert, so it
checks the DataFrame merge independently.
"""

from lineledger.config import HISTORY_COLUMNS, UPDATABLE_COLUMNS
from lineledger.plans.stored_sql import GMM_SEED_SQL, KRTV_SEED_SQL, SNAPSHOT_GMM_SQL, SNAPSHOT_KRTV_SQL

# Customer-base columns of the source tables, in order.
BASE_COLUMNS = (
    "fecha_datos", "brand_ds", "customer_id", "service_id", "phone_nm", "daily",
    "billing_type", "service_type", "tariff_ds", "load_ts",
)
ALL_COLUMNS = BASE_COLUMNS + tuple(n for n, _ in HISTORY_COLUMNS)


def _merge(target: str, source: str) -> str:
    picked = ",\n    ".join(
        f"CASE WHEN S.PK IS NOT NULL THEN S.{c} ELSE T.{c} END AS {c}" if c in UPDATABLE_COLUMNS else f"T.{c}"
        for c in ALL_COLUMNS
    )
    cols = ", ".join(ALL_COLUMNS)
    return f"""
WITH T AS ({target}), S AS ({source})
SELECT {picked.replace(chr(10) + '    ', ' ')}
FROM T LEFT JOIN S ON T.PK = S.PK AND T.MES = S.MES
UNION ALL
SELECT {cols} FROM S WHERE NOT EXISTS (SELECT 1 FROM T WHERE T.PK = S.PK AND T.MES = S.MES)
"""


HISTORY_BACKFILL_GMM_SQL = SNAPSHOT_GMM_SQL
HISTORY_BACKFILL_KRTV_SQL = SNAPSHOT_KRTV_SQL
ENSURE_HISTORY_SQL = f"SELECT * FROM ({SNAPSHOT_GMM_SQL}) WHERE FALSE"

DAILY_REFRESH_GMM_SQL = _merge(
    GMM_SEED_SQL, f"SELECT * FROM ({SNAPSHOT_GMM_SQL}) WHERE MES = DATE '2024-12-01'"
)
DAILY_REFRESH_KRTV_SQL = _merge(
    KRTV_SEED_SQL, f"SELECT * FROM ({SNAPSHOT_KRTV_SQL}) WHERE MES = DATE '2024-12-01'"
)
DAILY_REFRESH_ALL_SQL = f"({DAILY_REFRESH_GMM_SQL}) UNION ALL ({DAILY_REFRESH_KRTV_SQL})"

# A run stopped before its commit leaves the history as it was, so the rerun
# ends exactly where one uninterrupted refresh does.
RESTART_REFRESH_SQL = DAILY_REFRESH_GMM_SQL

MERGE_UPSERT_SQL = _merge(GMM_SEED_SQL, SNAPSHOT_GMM_SQL)

HISTORY_RELOAD_SQL = f"""
SELECT * FROM ({GMM_SEED_SQL}) WHERE MES NOT BETWEEN DATE '2024-10-01' AND DATE '2024-11-30'
UNION ALL
SELECT * FROM ({SNAPSHOT_GMM_SQL}) WHERE MES BETWEEN DATE '2024-10-01' AND DATE '2024-11-30'
"""

DELETE_PERIOD_SQL = f"""
SELECT * FROM ({SNAPSHOT_GMM_SQL}) WHERE MES NOT BETWEEN DATE '2024-10-01' AND DATE '2024-11-30'
"""

UNIFIED_HISTORY_SQL = f"({SNAPSHOT_GMM_SQL}) UNION ALL ({SNAPSHOT_KRTV_SQL})"

HISTORY_DRIFT_SQL = f"""
WITH A AS (SELECT * FROM ({DAILY_REFRESH_GMM_SQL}) WHERE PK IS NOT NULL),
B AS (SELECT * FROM ({SNAPSHOT_GMM_SQL}) WHERE PK IS NOT NULL)
SELECT coalesce(A.PK, B.PK) AS PK, coalesce(A.MES, B.MES) AS MES,
  CASE WHEN B.PK IS NULL THEN 'only_history' WHEN A.PK IS NULL THEN 'only_backfill' ELSE 'differs' END AS KIND
FROM A FULL OUTER JOIN B ON A.PK = B.PK AND A.MES = B.MES
WHERE A.PK IS NULL OR B.PK IS NULL OR {" OR ".join(f"A.{c} IS DISTINCT FROM B.{c}" for c in ALL_COLUMNS)}
"""

HISTORY_KEY_CHECK_SQL = f"""
SELECT PK, MES, count(*) AS ROWS FROM ({DAILY_REFRESH_ALL_SQL}) GROUP BY PK, MES HAVING count(*) > 1
"""
