"""Streaming loads: exactly-once appends across restarts, forced reloads and
cross-file de-duplication."""

from __future__ import annotations

import os
import tempfile

from salesmart.schemas import CRM_SALES_DETAILS
from salesmart.streaming import ingest

HEADER = ",".join(CRM_SALES_DETAILS.names)


def _drop(root: str, name: str, lines: list[str], mtime: int) -> None:
    path = os.path.join(root, "landing/crm/sales/2025/12", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join([HEADER] + lines) + "\n")
    os.utime(path, (mtime, mtime))


def test_incremental_load_survives_restarts_and_reload(spark):
    folder = tempfile.mkdtemp(prefix="salesmart-stream-")
    root, load_root = folder + "/root", folder + "/load"
    # Invented sales lines.
    _drop(root, "a.csv", ["SO1,P-1,7,20251201,,,10,1,10", "bad"], 1_700_000_000)
    first = ingest.managed_file_load(spark, root, load_root)
    assert first.count() == 1
    again = ingest.managed_file_load(spark, root, load_root)
    assert again.count() == 1
    _drop(root, "b_resend.csv", ["SO1,P-1,7,20251201,,,10,1,10"], 1_700_000_100)
    later = ingest.managed_file_load(spark, root, load_root)
    assert sorted((r.source_file, r.line_number) for r in later.collect()) == [
        ("landing/crm/sales/2025/12/a.csv", 2), ("landing/crm/sales/2025/12/b_resend.csv", 2)]
    reloaded = ingest.forced_reload(spark, root, load_root)
    assert reloaded.count() == 2
    assert ingest.current_table(spark, load_root).count() == 2


def test_ingest_keeps_first_arrival_of_repeated_records(spark):
    folder = tempfile.mkdtemp(prefix="salesmart-ingest-")
    root = folder + "/root"
    line = "SO9,P-1,7,20251201,,,10,2,0"
    _drop(root, "a.csv", [line, line], 1_700_000_000)
    out = ingest.streaming_sales_ingest(spark, root, folder + "/t", folder + "/c")
    _drop(root, "b.csv", [line, "SO9,P-2,7,20251201,,,10,2,5"], 1_700_000_100)
    out = ingest.streaming_sales_ingest(spark, root, folder + "/t", folder + "/c")
    rows = sorted((r.sls_prd_key, r.source_file, r.sls_price, r.sls_sales) for r in out.collect())
    assert rows == [("P-1", "landing/crm/sales/2025/12/a.csv", 5, 0),
                    ("P-2", "landing/crm/sales/2025/12/b.csv", 5, 10)]
    daily = ingest.streaming_daily_revenue(spark, folder + "/t", folder + "/d", folder + "/dc")
    assert [(r.revenue, r.lines) for r in daily.collect()] == [(10, 2)]


def test_a_file_found_late_supplies_the_source(spark):
    folder = tempfile.mkdtemp(prefix="salesmart-late-")
    root = folder + "/root"
    assert ingest.ingested_records(spark, folder + "/t").count() == 0
    line = "SO9,P-1,7,20251201,,,10,2,5"  # an invented sale
    _drop(root, "b.csv", [line], 1_700_000_100)
    ingest.streaming_sales_ingest(spark, root, folder + "/t", folder + "/c")
    _drop(root, "a.csv", [line], 1_700_000_000)
    found = ingest.streaming_sales_ingest(spark, root, folder + "/t", folder + "/c").collect()
    assert [r.source_file for r in found] == ["landing/crm/sales/2025/12/a.csv"]
    daily = ingest.streaming_daily_revenue(spark, folder + "/t", folder + "/d", folder + "/dc")
    assert [(r.revenue, r.lines) for r in daily.collect()] == [(10, 1)]
