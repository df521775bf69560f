"""Small hand-built source tables for edge-case tests.

Every identifier, phone number and code below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lineledger.sources import Sources

BASE_DDL = (
    "fecha_datos BIGINT, brand_ds STRING, customer_id STRING, service_id STRING, phone_nm STRING, "
    "daily BOOLEAN, billing_type STRING, service_type STRING, tariff_ds STRING, load_ts TIMESTAMP_NTZ"
)
SERVICES_DDL = (
    "period DATE, kpi STRING, service_type STRING, brand_ds STRING, customer_id STRING, phone_nm STRING, "
    "service_id STRING, account_id STRING, fix_access STRUCT<workorderid: STRING, provisioning_code: STRING, "
    "remote_id: STRING, territoryowner: STRING, gescal17: STRING, gescal37: STRING, footprint_owner: STRING, "
    "footprint_rank: BIGINT, iua: STRING>"
)
ROUTER_GMM_DDL = (
    "data_day_dt DATE, brand_ds STRING, customer_id STRING, identity_ds STRING, router_model_id STRING, "
    "router_model_alias STRING, router_model_wifi_type STRING, provcode_id STRING, workorder_id STRING, "
    "remote_id STRING, active_router_lg BOOLEAN"
)
ROUTER_KRTV_DDL = (
    "data_day_dt DATE, brand_ds STRING, customer_id STRING, service_id STRING, IUA STRING, "
    "conexion_data STRUCT<model: STRING>, provcode_id STRING, remoteId STRING"
)
TV_GMM_DDL = "data_day_dt DATE, customer_id STRING, brand_ds STRING, device_data STRUCT<modelName: STRING>"
TV_KRTV_DDL = "data_day_dt DATE, customer_id STRING, brand_ds STRING, deco_model STRING"


def base(day, brand="YOIGO", customer="1", service="10", phone="600", daily=True, billing="POSTPAID",
         stype="BROADBAND", tariff="t1", load=None):
    try:
        d = dt.datetime.strptime(str(day), "%Y%m%d")
    except ValueError:
        d = None
    load = load or (d + dt.timedelta(days=1) if d else dt.datetime(2024, 12, 1))
    return (day, brand, customer, service, phone, daily, billing, stype, tariff, load)


def service(customer="1", phone="600", service_id="10", brand="YOIGO", code="PC1", iua="IUA1",
            account="500", period=dt.date(2024, 9, 1), kpi="eop", stype="FIX", fix=True, owner="OWN"):
    fa = (f"WO{service_id}", code, f"RM{service_id}", "NORTE", "G17", "G37", owner, 1, iua) if fix else None
    return (period, kpi, stype, brand, customer, phone, service_id, account, fa)


def router_gmm(code="PC1", model="M1", day=dt.date(2024, 9, 10), active=True, customer="1", brand="YOIGO",
               identity="id1", workorder="WOR", remote="RMR"):
    alias = None if model is None else f"{model}-alias"
    wifi = None if model is None else "WIFI6"
    return (day, brand, customer, identity, model, alias, wifi, code, workorder, remote, active)


def router_krtv(code="PC1", iua="IUA1", model="K1", day=dt.date(2024, 9, 10), customer="1", brand="VIRGIN",
                service_id="10", remote="RMK"):
    return (day, brand, customer, service_id, iua, None if model is None else (model,), code, remote)


def tv_gmm(customer="1", brand="YOIGO", model="D1", day=dt.date(2024, 9, 12)):
    return (day, customer, brand, None if model is None else (model,))


def tv_krtv(customer="1", brand="VIRGIN", model="D1", day=dt.date(2024, 9, 12)):
    return (day, customer, brand, model)


def frame(spark: SparkSession, rows, ddl: str) -> DataFrame:
    return spark.createDataFrame(rows, ddl)


def sources(spark: SparkSession, base_rows=(), services=(), routers_gmm=(), routers_krtv=(), tvs_gmm=(),
            tvs_krtv=()) -> Sources:
    return Sources(
        spark,
        overrides={
            "customer_base": frame(spark, list(base_rows), BASE_DDL),
            "services": frame(spark, list(services), SERVICES_DDL),
            "router_gmm": frame(spark, list(routers_gmm), ROUTER_GMM_DDL),
            "router_krtv": frame(spark, list(routers_krtv), ROUTER_KRTV_DDL),
            "tv_gmm": frame(spark, list(tvs_gmm), TV_GMM_DDL),
            "tv_krtv": frame(spark, list(tvs_krtv), TV_KRTV_DDL),
        },
    )
