"""The command line: checks, backfill, refresh and reload against a fresh store."""

import tempfile

from lineledger.__main__ import main
from lineledger.sources import TableStore
from tests.helpers import data_dir


def test_backfill_refresh_and_reload(spark):
    src = data_dir("sf0.001")
    folder = tempfile.mkdtemp(prefix="cli-test-")
    assert main(["check", "--sources", src]) == 0
    common = ["--sources", src, "--store", folder, "--start", "2024-09-01"]
    assert main(["backfill", *common, "--run-date", "2024-12-10"]) == 0
    store = TableStore(spark, folder)
    before = store.read("unified_history").count()
    assert main(["refresh", *common, "--run-date", "2024-12-18"]) == 0
    after = store.read("unified_history")
    assert after.count() >= before
    assert after.count() == store.read("gmm_history").count() + store.read("krtv_history").count()
    assert main(["reload", *common, "--run-date", "2024-12-18", "--family", "GMM",
                 "--from", "2024-10-01", "--to", "2024-10-31"]) == 0
