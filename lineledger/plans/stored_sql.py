"""Names of the stored tables that the reports' reference SQL reads.

The staging and snapshot jobs store these tables for the standard run date.  A ``_seed`` table holds
the snapshot of the earlier run date that histories are first filled from.
"""

ROUTERS_GMM_SQL = "SELECT * FROM routers_gmm"
DECODERS_GMM_SQL = "SELECT * FROM decoders_gmm"
DECODERS_KRTV_SQL = "SELECT * FROM decoders_krtv"
SERVICE_ROUTERS_GMM_SQL = "SELECT * FROM service_routers_gmm"
SERVICE_ROUTERS_KRTV_SQL = "SELECT * FROM service_routers_krtv"
LATEST_PER_MONTH_SQL = "SELECT * FROM latest_per_month"
SNAPSHOT_GMM_SQL = "SELECT * FROM snapshot_gmm"
SNAPSHOT_KRTV_SQL = "SELECT * FROM snapshot_krtv"
GMM_SEED_SQL = "SELECT * FROM snapshot_gmm_seed"
KRTV_SEED_SQL = "SELECT * FROM snapshot_krtv_seed"
