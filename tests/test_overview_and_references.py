"""The account overview and the reference check, on small rows made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from reportkit.operators.quality import check_references
from reportkit.plans.accounts import account_overview


def test_account_overview_multiplies_nothing(spark):
    day = dt.date(2024, 2, 29)
    master = spark.createDataFrame([(1, "b", "C1"), (1, "a", "C2"), (2, None, "C1"), (None, "x", "C1")], "account_id long, account_name string, company string")
    sales = "account_id long, amount decimal(18,2), order_date date"
    lines = spark.createDataFrame([(1, Decimal(5), day), (1, Decimal(5), day), (3, None, None), (None, Decimal(9), day)], sales)
    web = spark.createDataFrame([(1, Decimal(7), dt.date(2024, 1, 1)), (4, Decimal(2), None)], sales)
    got = {r.account_id: tuple(r)[1:] for r in account_overview(master, lines, web).collect()}
    assert got == {
        1: ("a", 2, Decimal(10), 2, Decimal(7), 1, dt.date(2024, 1, 1), day),
        2: (None, 1, None, 0, None, 0, None, None),
        3: (None, 0, None, 1, None, 0, None, None),
        4: (None, 0, None, 0, Decimal(2), 1, None, None),
    }
    none = account_overview(master.limit(0), lines.limit(0), web.limit(0))
    assert none.count() == 0


def test_references_also_of_empty_tables(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), (" a", None), (None, 3), ("", 1)], "code string, id int")
    codes = spark.createDataFrame([("a",), ("a",), ("b",), ("b",), (None,), (None,)], "k string")
    ids = spark.createDataFrame([(1,), (2,), (3,)], "k int")
    lookups = {("t", "code"): codes, ("t", "id"): ids}
    assert {tuple(r) for r in check_references([("t", rows, ["code", "id"])], lookups).collect()} == {
        ("t", "code", 5, 1, 2, 2, 2), ("t", "id", 5, 1, 0, 0, 0)}
    empty = check_references([("t", rows.limit(0), ["code", "id"])], {("t", "code"): codes.limit(0), ("t", "id"): ids})
    assert {tuple(r) for r in empty.collect()} == {("t", "code", 0, 0, 0, 0, 0), ("t", "id", 0, 0, 0, 0, 0)}
