"""Run window, brand-family settings and the fixed history layout."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


def _as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def month_start(day: dt.date) -> dt.date:
    return day.replace(day=1)


def next_month(day: dt.date) -> dt.date:
    first = day.replace(day=1)
    return (first + dt.timedelta(days=32)).replace(day=1)


# First day of the history; later refreshes never look further back.
DEFAULT_START = dt.date(2024, 9, 1)


@dataclass(frozen=True)
class RunWindow:
    """The dates a run is bound to, resolved once on the driver.

    ``start`` opens every source window; ``run_date`` closes the windows that
    have an upper bound (customer base and decoders) and names the month a
    daily refresh merges.  ``run_date`` defaults to today, so that a scheduled
    run and a replay of a past day use the same code.
    """

    start: dt.date = DEFAULT_START
    run_date: dt.date = field(default_factory=dt.date.today)

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", _as_date(self.start))
        object.__setattr__(self, "run_date", _as_date(self.run_date))

    @property
    def current_month(self) -> dt.date:
        return month_start(self.run_date)

    def with_run_date(self, run_date: dt.date | str) -> "RunWindow":
        return RunWindow(self.start, _as_date(run_date))


@dataclass(frozen=True)
class Family:
    """Everything that differs between the two brand families.

    Both families run the same code path; these settings select the source
    tables, the fields that carry the router and decoder models and the keys
    each join uses.
    """

    name: str
    brands: tuple[str, ...]
    router_table: str
    tv_table: str
    # Only GMM telemetry carries an activity flag, and only GMM filters on it.
    active_routers_only: bool
    # KRTV services are restricted to the family's brands; GMM takes all.
    filter_service_brands: bool
    # KRTV routers must also agree on the access identifier (IUA).
    match_access_id: bool
    # KRTV base rows must also agree on the service identifier.
    join_on_service: bool
    # GMM carries router alias and Wi-Fi type into history; KRTV leaves NULL.
    router_alias_columns: bool


# Brand lists of the two families, compared exactly; PEPEPEHONE is spelled as
# the family list has it (the data also carries PEPEPHONE, which no family accepts).
GMM_BRANDS = ("YOIGO", "MASMOVIL", "GUUK", "PEPEPEHONE", "OPERADORES", "LLAMAYA")
KRTV_BRANDS = ("VIRGIN", "R", "EUSKALTEL", "RACC", "TELECABLE")

GMM = Family(
    name="GMM",
    brands=GMM_BRANDS,
    router_table="router_gmm",
    tv_table="tv_gmm",
    active_routers_only=True,
    filter_service_brands=False,
    match_access_id=False,
    join_on_service=False,
    router_alias_columns=True,
)

KRTV = Family(
    name="KRTV",
    brands=KRTV_BRANDS,
    router_table="router_krtv",
    tv_table="tv_krtv",
    active_routers_only=False,
    filter_service_brands=True,
    match_access_id=True,
    join_on_service=True,
    router_alias_columns=False,
)

FAMILIES = {"GMM": GMM, "KRTV": KRTV}

# Columns the history appends after the customer-base columns, in order.
HISTORY_COLUMNS = (
    ("MES", "date"),
    ("SERVICE_ID_SEMANTIC", "bigint"),
    ("ACCOUNT_ID_SEMANTIC", "bigint"),
    ("WORKORDER_ID", "string"),
    ("PROVISIONING_CODE", "string"),
    ("REMOTE_ID", "string"),
    ("TERRITORYOWNER", "string"),
    ("GESCAL37", "string"),
    ("FOOTPRINT_OWNER", "string"),
    ("FOOTPRINT_RANK", "string"),
    ("ROUTER_MODEL_ID", "string"),
    ("ROUTER_MODEL_ALIAS", "string"),
    ("ROUTER_MODEL_WIFI_TYPE", "string"),
    ("PROVCODE_ID_ROUTER", "string"),
    ("REMOTE_ID_ROUTER", "string"),
    ("DECO_MODEL", "string"),
    ("PK", "string"),
    ("DEVICE_TYPE", "string"),
    ("DEVICE_TYPE2", "string"),
)

# The 17 columns a merge overwrites on a matched (PK, MES); everything else
# keeps the value it had when the row was first inserted.
UPDATABLE_COLUMNS = tuple(
    name for name, _ in HISTORY_COLUMNS if name not in ("MES", "PK")
)

# Enrichment columns ordered for the tie-break, SERVICE_ID_SEMANTIC..DECO_MODEL.
ENRICHMENT_COLUMNS = UPDATABLE_COLUMNS[:-2]

HISTORY_KEY = ("PK", "MES")

# Customer-base columns the job itself reads; any other column passes through.
BASE_KEY_PARTS = ("brand_ds", "customer_id", "service_id", "phone_nm")
