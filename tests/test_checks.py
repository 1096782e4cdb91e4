"""Key and contract checks on hand-made raw rows, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from caskline import spec as S
from caskline.operators import checks as C

FIELDS = S.SALES.raw_fields + ["landed_at"]
LANDED = dt.datetime(2019, 1, 8, 6, 0)


def _raw(spark, rows):
    full = []
    for r in rows:
        base = {f: None for f in FIELDS}
        base.update(invoice_line_no="K", date="2019-01-07", landed_at=LANDED)
        base.update(r)
        full.append(tuple(base[f] for f in FIELDS))
    return spark.createDataFrame(full, ", ".join(f"{f} string" for f in S.SALES.raw_fields) + ", landed_at timestamp")


def test_missing_key_gate_counts_null_and_empty_not_blank(spark):
    df = _raw(spark, [{"invoice_line_no": None}, {"invoice_line_no": ""}, {"invoice_line_no": " "}, {}])
    r = C.missing_key_gate(df).collect()[0]
    assert (r.missing, r.total) == (2, 4)
    with pytest.raises(C.BatchRejected, match="2 of 4 records are missing invoice_line_no"):
        C.gate(C.batch_health(df))


def test_out_of_window_audit_compares_text(spark):
    df = _raw(spark, [{"date": "2019-01-01T00:00:00.000"}, {"date": "2019-01-31"}, {"date": "2018-12-31"},
                      {"date": "2019-02-01"}, {"date": None}, {"date": "2019-1-5"}])
    r = C.out_of_window_audit(df, dt.date(2019, 1, 1), dt.date(2019, 1, 31)).collect()[0]
    assert (r.outside, r.total) == (4, 6)


def test_enforce_contract_rules(spark):
    df = _raw(spark, [
        {"invoice_line_no": "K" * 51},                       # too long key
        {"state_bottle_cost": "123456789.1"},                # out of range for DECIMAL(10,2)
        {"pack": "12345678901"},                             # 11 digits
        {"pack": "12.0"}, {"pack": " "}, {"pack": "abc"},    # not integers
        {"sale_dollars": "abc"}, {"sale_dollars": "9999999999.995"},
        {"store_location": "X" * 256}, {"store_location": '{"coordinates":[1,2]}' + " " * 300},
        {"invoice_line_no": ""},
        {"pack": "", "sale_dollars": "", "store_location": ""},   # empty is never a breach
    ])
    got = {(r.column_name, r.rule): (r.violations, r.keys) for r in C.enforce_contract(df).collect()}
    assert got == {
        ("invoice_line_no", "too_long"): (1, 1),
        ("invoice_line_no", "missing"): (1, 1),
        ("state_bottle_cost", "out_of_range"): (1, 1),
        ("pack", "out_of_range"): (1, 1),
        ("pack", "not_integer"): (3, 1),
        ("sale_dollars", "not_decimal"): (1, 1),
        ("sale_dollars", "out_of_range"): (1, 1),
        ("store_location", "too_long"): (1, 1),
    }
    health = C.batch_health(df)
    assert health["flagged"] == 10 and health["missing"] == 1


def test_quarantine_reasons(spark):
    df = _raw(spark, [{"pack": "abc", "sale_dollars": "x"}, {}])
    clean, flagged = C.quarantine_split(df)
    assert clean.count() == 1
    assert [r.reasons for r in flagged.collect()] == ["pack:not_integer,sale_dollars:not_decimal"]
    bad = C.bad_number_quarantine(df).collect()
    assert [r.reason for r in bad] == ["pack,sale_dollars"]


def test_the_short_test_of_a_row_agrees_with_its_list_of_breaches(spark):
    odd = [None, "", " ", "5", "-5", "+5", " 5 ", "1|2", "|", "-", "1.", "1.5", ".5", "1.005", "1e3", "99999999.995", "9999999999", "99999999999", "5\n"]
    fields = [c.source for c in S.SALES.columns if c.conversion in (S.INTEGER, S.DECIMAL)]
    df = _raw(spark, [{f: text} for f in fields for text in odd] + [{fields[0]: a, fields[1]: b} for a in odd for b in odd])
    assert df.where(C.is_flagged() != (F.size(C.breach_list()) > 0)).count() == 0
    assert 0 < df.where(C.is_flagged()).count() < df.count()
