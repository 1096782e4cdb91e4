"""Star schema, baskets and restated months on made-up rows with expected results written out."""

import datetime as dt
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest

from caskline import spec as S
from caskline.operators import baskets
from caskline.operators.restatement import restated_months
from caskline.plans.model import write_star
from caskline.sources.workspace import new_workspace


def _sales(spark, *rows):
    """Stored lines of (key, date, store, name, item, price, bottles)."""
    names = ("invoice_item_number", "sale_date", "store_number", "store_name", "item_number", "state_bottle_retail", "bottles_sold")
    day = dt.date.fromisoformat
    given = [dict(zip(names, row)) | {"sale_date": row[1] and day(row[1]), "sale_dollars": Decimal(1), "_loaded_at": dt.datetime(2020, 6, 1)} for row in rows]
    return spark.createDataFrame([tuple(row.get(n) for n in S.SALES.stored_schema.names) for row in given], S.SALES.stored_schema)


def test_facts_carry_the_versions_of_their_date(spark):
    one, two = Decimal("1.00"), Decimal("2.00")
    sales = _sales(
        spark, ("a", "2020-01-01", "7", "Old", "i", None, 1), ("b", "2020-01-02", "7", "Old", "i", one, 1),
        ("c", "2020-02-01", "7", "New", "i", two, 1), ("d", "2020-02-01", "7", "New", "i", two, 1), ("e", "2020-02-01", "7", "Odd", "i", one, 1),
        ("f", "2020-03-01", "7", "Old", "i", None, 1), ("g", "2020-02-15", "07", None, "i", None, 1), ("h", None, "7", "Old", "i", one, 1),
        ("j", "2020-02-01", None, "x", None, one, 1), ("k", "2020-02-01", "7", "New", "unpriced", None, None))
    path = new_workspace(spark, "t-star")
    got = {r.invoice_item_number: (r.store_version, r.price_version) for r in write_star(sales, path).collect()}
    assert got == {"a": (1, None), "b": (1, 1), "c": (2, 2), "d": (2, 2), "e": (2, 2),      # the date's name and price, not the line's
                   "f": (3, 2), "g": (1, 2), "h": (None, None), "j": (None, None), "k": (2, None)}
    assert spark.read.parquet(f"{path}/stores").count() == 4 and spark.read.parquet(f"{path}/prices").count() == 2
    assert write_star(sales.limit(0), new_workspace(spark, "t-star")).count() == 0


@pytest.mark.parametrize("basket_slice", [2, 64])
def test_pairs_above_the_threshold(spark, monkeypatch, basket_slice):
    monkeypatch.setattr(baskets, "BASKET_SLICE", basket_slice)
    held = {("s", "2020-01-01"): "abcdefg", ("s", "2020-01-02"): "ab", ("t", "2020-01-01"): "abc", ("t", "2020-01-03"): "c", ("u", "2020-01-01"): "xz"}
    rows = [(f"{k}{i}", k[1], k[0], "n", item, None, 1) for k, items in held.items() for i, item in enumerate(items)]
    rows += [("again", "2020-01-02", "s", "n", "a", None, 5), ("back", "2020-01-02", "s", "n", "c", None, -1), ("none", "2020-01-02", "s", "n", "d", None, None),
             ("r1", None, "s", "n", "a", None, 1), ("r2", "2020-01-09", None, "n", "a", None, 1), ("r3", "2020-01-09", "s", "n", None, None, 1)]
    for per_mille in (400, 401, 1):      # two of five baskets are exactly 400
        count = Counter(pair for items in held.values() for pair in combinations(sorted(items), 2))
        got = baskets.bought_together(_sales(spark, *rows), per_mille).collect()
        assert {(r.item_a, r.item_b): r.baskets for r in got} == {p: n for p, n in count.items() if 1000 * n >= 5 * per_mille}
    ab = next(r for r in got if (r.item_a, r.item_b) == ("a", "b"))
    assert (ab.support, ab.confidence_ab, ab.confidence_ba) == (0.6, 1.0, 1.0) and abs(ab.lift - 5 / 3) < 1e-12
    assert baskets.bought_together(_sales(spark)).count() == 0
