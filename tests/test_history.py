"""History scenarios against their reference SQL, and daily replays worked out by hand."""

import datetime as dt

import pytest

from lineledger import queries as Q
from lineledger.config import GMM
from lineledger.plans import history as H
from tests import builders as B
from tests.helpers import data_dir


def test_published_rows_equal_each_history(spark):
    found = Q.unified_history_by_family_month(spark, data_dir("sf0.001")).collect()
    assert {r.FAMILY for r in found} == {"GMM", "KRTV"}
    assert all(r.UNIFIED_ROWS == r.HISTORY_ROWS > 0 for r in found)


def test_a_replay_keeps_the_first_base_columns_and_the_last_devices(spark):
    day = dt.date
    rows = [
        B.base(20241101, tariff="first"), B.base(20241103, tariff="second"), B.base(20241202, tariff="december"),
        B.base(20241102, customer="2", phone=None, tariff="a"), B.base(20241003, customer="3"),
    ]
    decoders = [B.tv_gmm(model="D9", day=day(2024, 11, 1)), B.tv_gmm(model="D1", day=day(2024, 11, 20)), B.tv_gmm(model="D0", day=day(2024, 12, 3))]
    src, store = B.sources(spark, rows, tvs_gmm=decoders), Q.fresh_store(spark)
    found = H.replay_daily(GMM, src, store, day(2024, 9, 1), day(2024, 11, 29), day(2024, 12, 3)).collect()
    lines = sorted((r.MES.month, r.tariff_ds, r.DECO_MODEL) for r in found if r.PK)
    # Replayed from 29 November on: the second tariff is the newest by then, and December's first decoder comes a day later.
    assert lines == [(11, "second", "D1"), (12, "december", "D0")]
    # A line without a key can't be told apart, so each of the two runs in November adds it.
    assert [(r.MES.month, r.tariff_ds) for r in found if not r.PK] == [(11, "a")] * 2


def test_a_replayed_line_keeps_its_first_row(spark):
    rows = [B.base(20241101, tariff="first"), B.base(20241102, tariff="second")]
    found = H.replay_daily(GMM, B.sources(spark, rows), Q.fresh_store(spark), dt.date(2024, 9, 1), dt.date(2024, 11, 1), dt.date(2024, 11, 2)).collect()
    assert [(r.fecha_datos, r.tariff_ds) for r in found] == [(20241101, "first")]


def test_a_replayed_run_merges_only_what_changed(spark, monkeypatch):
    day, merged, merge = dt.date, [], H.merge_slice

    def counted(store, name, rows, months, **options):
        merged.append(rows.count())
        merge(store, name, rows, months, **options)

    monkeypatch.setattr(H, "merge_slice", counted)
    rows = [B.base(20241100 + d, tariff=f"t{d}") for d in (1, 2, 3, 4)] + [B.base(20241102, customer="2", phone=None)]
    src = B.sources(spark, rows, tvs_gmm=[B.tv_gmm(model="D1", day=day(2024, 11, 3))])
    found = H.replay_daily(GMM, src, Q.fresh_store(spark), day(2024, 9, 1), day(2024, 11, 1), day(2024, 11, 4)).collect()
    # The new line, the line without a key, that one and the first decoder, and again the line without a key.
    assert merged == [1, 1, 2, 1]
    assert [(r.tariff_ds, r.DECO_MODEL) for r in found if r.PK] == [("t1", "D1")]
    assert len([r for r in found if not r.PK]) == 3


def test_a_replay_follows_a_key_that_two_customers_share(spark):
    day = dt.date
    rows = [B.base(20241101, customer="1", service="10"), B.base(20241102, customer="11", service="0"), B.base(20241103, customer="1", service="10")]
    decoders = [B.tv_gmm(customer="1", model="D1"), B.tv_gmm(customer="11", model="D2")]
    for last, model in ((1, "D1"), (2, "D2"), (3, "D1")):
        src, store = B.sources(spark, rows, tvs_gmm=decoders), Q.fresh_store(spark)
        found = H.replay_daily(GMM, src, store, day(2024, 9, 1), day(2024, 11, 1), day(2024, 11, last)).collect()
        assert [(r.customer_id, r.DECO_MODEL) for r in found] == [("1", model)]
