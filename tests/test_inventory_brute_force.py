"""Forward days on hand on the real tables against a day-by-day Python evaluation."""

from __future__ import annotations

import calendar
import datetime as dt
import math
import os
from collections import defaultdict

import pyarrow.parquet as pq

from reportkit.plans import inventory as PI


def shift(d: dt.date, months: int) -> dt.date:
    y, m = divmod(d.year * 12 + d.month - 1 + months, 12)
    last = calendar.monthrange(y, m + 1)[1]
    at_end = d.day == calendar.monthrange(d.year, d.month)[1]
    return dt.date(y, m + 1, last if at_end else min(d.day, last))


def expected_forward(sf):
    lines = pq.read_table(os.path.join(sf, "revenue_lines.parquet"), columns=["order_date", "amount"]).to_pylist()
    s = defaultdict(lambda: None)
    for r in lines:
        if r["order_date"] is None:
            continue
        if r["amount"] is not None:
            s[r["order_date"]] = (s[r["order_date"]] or 0) + r["amount"]
        else:
            s.setdefault(r["order_date"], None)
    days = sorted(s)
    prefix, run, count = {}, 0, 0
    first, last = days[0], days[-1]
    d = first
    while d <= last:
        if s.get(d) is not None:
            run += s[d]
            count += 1
        prefix[d] = (run, count)
        d += dt.timedelta(days=1)

    def at(x):
        if x < first:
            return (0, 0)
        return prefix[min(x, last)]

    def trailing(x):
        a, b = at(x), at(shift(x, -12))
        return a[0] - b[0] if a[1] - b[1] > 0 else None

    snaps = pq.read_table(os.path.join(sf, "stock_snapshots.parquet")).to_pylist()
    inv, seen = defaultdict(lambda: None), set()
    for r in snaps:
        if r["snapshot_kind"] != "month_end" or r["snapshot_id"] in seen:
            continue
        seen.add(r["snapshot_id"])
        k = r["snapshot_date"].replace(day=1)
        if r["inventory_value"] is not None:
            inv[k] = (inv[k] or 0) + r["inventory_value"]
    out = {}
    m = first.replace(day=1)
    while m <= last.replace(day=1):
        a = m.replace(day=calendar.monthrange(m.year, m.month)[1])
        grown = []
        d = shift(a, -12) + dt.timedelta(days=1)
        while d <= a:
            if s.get(d) is not None:
                now, base = trailing(d), trailing(shift(d, -24))
                r = 0.0 if not base else float(now or 0) / float(base)
                if r >= 0:
                    grown.append(float(s[d]) * (r ** 0.5))
            d += dt.timedelta(days=1)
        mean = sum(grown) / len(grown) if grown else None
        doh = None
        if inv[m] is not None and mean is not None and mean * 12 / 365 != 0:
            doh = float(inv[m]) / (mean * 12 / 365)
        out[m] = doh
        m = shift(m, 1).replace(day=1)
    return out


def test_forward_days_on_hand_matches_python(spark, sf001):
    expected = expected_forward(sf001)
    got = {r.month_start: r.days_on_hand for r in PI.forward_days_on_hand(spark, sf001).collect()}
    assert set(got) == set(expected)
    for m, e in expected.items():
        g = got[m]
        assert (g is None and e is None) or (g is not None and e is not None and math.isclose(g, e, rel_tol=1e-9)), m
    prior = {r.month_start: r.prior_days_on_hand for r in PI.prior_forward_days_on_hand(spark, sf001).collect()}
    for m in expected:
        back = shift(m, -12)
        e = expected.get(back)
        assert (prior[m] is None and e is None) or math.isclose(prior[m], e, rel_tol=1e-9), m
