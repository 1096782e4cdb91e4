"""The keyed upsert on a hand-made target and batch.

Keys A to D cover a partial update that moves a row to another month, a
target row without a batch row, a null that overwrites, and an insert.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from caskline import spec as S
from caskline.operators import upsert as U

T0 = dt.datetime(2019, 1, 1, 0, 0)
T1 = dt.datetime(2019, 3, 1, 6, 0)


def _rows(spark, rows):
    """rows: (key, date, store_name, city, dollars, stamp); other columns null."""
    full = []
    for k, d, name, city, dollars, ts in rows:
        r = {c: None for c in S.SALES.stored_columns}
        r.update(invoice_item_number=k, sale_date=d, store_name=name, city=city,
                 sale_dollars=None if dollars is None else Decimal(dollars), _loaded_at=ts)
        full.append(tuple(r[c] for c in S.SALES.stored_columns))
    return spark.createDataFrame(full, S.SALES.stored_schema)


def _target(spark):
    return _rows(spark, [("A", dt.date(2019, 1, 31), "Old", "AMES", "10", T0),
                         ("B", dt.date(2019, 1, 5), "Keep", "AMES", "20", T0),
                         ("C", dt.date(2019, 1, 6), "Old", "AMES", "30", T0)])


def _batch(spark):
    return _rows(spark, [("A", dt.date(2019, 2, 1), "New", "BOONE", "11", T1),
                         ("C", dt.date(2019, 1, 6), None, "BOONE", None, T1),
                         ("D", dt.date(2019, 2, 2), "Fresh", "BOONE", "40", T1)])


def _by_key(df):
    return {r["invoice_item_number"]: (r["sale_date"], r["store_name"], r["city"], r["sale_dollars"], r["_loaded_at"])
            for r in df.collect()}


EXPECTED = {
    "A": (dt.date(2019, 2, 1), "New", "AMES", Decimal("11.00"), T1),
    "B": (dt.date(2019, 1, 5), "Keep", "AMES", Decimal("20.00"), T0),
    "C": (dt.date(2019, 1, 6), None, "AMES", None, T1),
    "D": (dt.date(2019, 2, 2), "Fresh", "BOONE", Decimal("40.00"), T1),
}


def test_broadcast_and_shuffle_forms_agree(spark):
    small = U.upsert_rows(_target(spark), F.broadcast(_batch(spark)))
    big = U.upsert_rows(_target(spark), _batch(spark).hint("merge"))
    assert _by_key(small) == EXPECTED
    assert _by_key(big) == EXPECTED


def test_actions_and_metrics(spark):
    merged = U.upsert(_target(spark), _batch(spark))
    counts = {r[0]: r[1] for r in merged.groupBy("_action").count().collect()}
    assert counts == {"insert": 1, "update": 2, "keep": 1}
    keys = _target(spark).select("invoice_item_number", F.date_format("sale_date", "yyyy-MM").alias("sale_month"))
    m = U.merge_metrics(keys, _batch(spark), 3).collect()[0]
    assert (m.inserted, m.updated, m.source_rows) == (1, 2, 3)


def test_replay_changes_only_the_stamp(spark):
    once = U.upsert_rows(_target(spark), _batch(spark))
    twice = U.upsert_rows(once, _batch(spark))
    assert _by_key(once) == _by_key(twice)


def test_null_kept_column_stays_null(spark):
    target = _rows(spark, [("C", dt.date(2019, 1, 6), "Old", None, "30", T0)])
    out = _by_key(U.upsert_rows(target, _batch(spark)))
    assert out["C"][2] is None


def test_moved_and_affected_months(spark):
    keys = _target(spark).select("invoice_item_number", F.date_format("sale_date", "yyyy-MM").alias("sale_month"))
    months = {r.sale_month: (r.in_batch, r.in_target) for r in U.affected_months(keys, _batch(spark)).collect()}
    assert months == {"2019-01": (True, True), "2019-02": (True, False)}
    moved = [(r.invoice_item_number, r.old_month, r.new_month) for r in U.moved_keys(_target(spark), _batch(spark)).collect()]
    assert moved == [("A", "2019-01", "2019-02")]
