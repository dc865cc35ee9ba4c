"""The batch-by-batch account merge against a plain Python evaluation of its rules."""

from __future__ import annotations

import os
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

from reportkit.plans import tables as PT

MASTER_COLS = ["account_id", "company_code", "account_name", "status_code", "region_code", "phone", "email",
               "credit_limit", "extra", "created_on"]
PLAIN = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def lenient(text):
    if text is None or not PLAIN.match(text.strip()):
        return None
    return Decimal(text.strip()).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def brute_force_merge(master, feed):
    table = [dict(r) for r in master]
    for b in sorted({r["batch_id"] for r in feed}):
        rows = list({tuple(sorted(r.items())): r for r in feed if r["batch_id"] == b}.values())
        keyed, unkeyed = {}, []
        for r in rows:
            key = (r["account_id"], r["company_code"])
            if None in key:
                unkeyed.append(r)
            else:
                keyed.setdefault(key, []).append(r)
        chosen = []
        for key, rs in keyed.items():
            top = max(r["extracted_at"] for r in rs)
            latest = [r for r in rs if r["extracted_at"] == top]
            assert len(latest) == 1, f"tie for {key}"
            chosen.append(latest[0])
        conformed = [{"account_id": r["account_id"], "company_code": r["company_code"],
                      "account_name": r["account_name"], "status_code": r["status_code"],
                      "region_code": r["region_code"], "phone": r["phone"], "email": r["email"],
                      "credit_limit": lenient(r["credit_limit_text"]), "extra": None, "created_on": "LOAD"}
                     for r in chosen + unkeyed]
        for s in conformed:
            key = (s["account_id"], s["company_code"])
            hits = [i for i, t in enumerate(table) if None not in key and (t["account_id"], t["company_code"]) == key]
            for i in hits:
                table[i] = dict(s)
            if not hits:
                table.append(dict(s))
    return table


def test_account_merge_matches_brute_force(spark, sf001):
    master = pq.read_table(os.path.join(sf001, "account_master.parquet")).to_pylist()
    feed = pq.read_table(os.path.join(sf001, "account_feed.parquet")).to_pylist()
    expected = brute_force_merge(master, feed)
    got = [r.asDict() for r in PT.account_upsert_merge(spark, sf001).collect()]

    def without_time(r):
        return tuple(r[c] for c in MASTER_COLS if c != "created_on")

    assert Counter(map(without_time, got)) == Counter(map(without_time, expected))
    # Rows no batch touched keep their own created_on; the others carry the load time.
    untouched = Counter((without_time(r), r["created_on"].replace(tzinfo=None))
                        for r in expected if r["created_on"] != "LOAD")
    kept = Counter((without_time(r), r["created_on"]) for r in got)
    assert all(kept[k] >= n for k, n in untouched.items())


def test_account_merge_fails_on_a_tied_batch_after_recording_earlier_ones(spark, data_root):
    """The odd tables hold two differing feed rows of one key that share the latest extraction time."""
    import pytest

    from reportkit.operators.tables import read_progress
    from reportkit.session import run_folder
    from reportkit.sources.tables import read_table

    odd = os.path.join(data_root, "odd")
    feed = pq.read_table(os.path.join(odd, "account_feed.parquet")).to_pylist()
    tied_batches = set()
    for b in {r["batch_id"] for r in feed}:
        rows = {tuple(sorted(r.items())) for r in feed if r["batch_id"] == b}
        latest = {}
        for r in map(dict, rows):
            key = (r["account_id"], r["company_code"])
            if None not in key:
                latest.setdefault(key, []).append(r["extracted_at"])
        if any(ts.count(max(ts)) > 1 for ts in latest.values()):
            tied_batches.add(b)
    assert tied_batches
    folder = run_folder(spark, "odd_merge")
    with pytest.raises(Exception, match="conflicting source rows"):
        PT.merge_account_feed(spark, read_table(spark, odd, "account_master"), read_table(spark, odd, "account_feed"),
                              folder)
    done = [e["step"] for e in read_progress(spark, f"{folder}/_progress") if e["step"] >= 0]
    assert done == sorted(b for b in {r["batch_id"] for r in feed} if b < min(tied_batches))
