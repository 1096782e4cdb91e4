"""Checks on raw records before anything is written.

A load checks its whole batch in one aggregate pass and fails before any write
if a key is missing or a field breaks the stored table's declared contract.
The same rules, one row per breach, feed the contract report and the
quarantine of a bulk load.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskline import spec as S
from caskline.functions import parsing as P

MISSING = "missing"
TOO_LONG = "too_long"
NOT_INTEGER = "not_integer"
NOT_DECIMAL = "not_decimal"
OUT_OF_RANGE = "out_of_range"

class BatchRejected(ValueError):
    """A batch broke the key or contract rules; nothing was written."""


def _breaches(col: S.Column) -> list[tuple[str, Column]]:
    """(rule, condition) pairs for one raw field."""
    raw = F.col(col.source)
    present = ~P.is_blank_or_null(raw)
    rules: list[tuple[str, Column]] = []
    if col.on_match == S.KEY:
        rules.append((MISSING, P.is_blank_or_null(raw)))
    if col.max_length is not None:
        rules.append((TOO_LONG, _too_long(col)))
    if col.conversion == S.INTEGER:
        is_int = raw.rlike(P.INTEGER_TEXT)
        rules.append((NOT_INTEGER, present & ~is_int))
        rules.append((OUT_OF_RANGE, present & is_int & ~P.integer_fits(raw, col.precision)))
    if col.conversion == S.DECIMAL:
        numeric = P.decimal_numeric(raw)
        rules.append((NOT_DECIMAL, present & ~numeric))
        rules.append((OUT_OF_RANGE, present & numeric & P.decimal_value(raw, col.precision, col.scale).isNull()))
    return rules


def _too_long(col: S.Column) -> Column:
    raw = F.col(col.source)
    long = F.length(raw) > col.max_length
    if col.conversion == S.GEOJSON:
        # An object converts to "POINT (x y)" with two numbers of at most
        # 38 digits each, far below any declared limit, or to null; so only
        # text kept as it is can be too long.
        long = long & ~raw.startswith("{")
    return F.coalesce(long, F.lit(False))


def _any_breach(col: S.Column) -> Column | None:
    """One condition per field for 'breaks some rule', cheaper than the rules one by one."""
    raw = F.col(col.source)
    present = ~P.is_blank_or_null(raw)
    conds = []
    if col.on_match == S.KEY:
        conds.append(P.is_blank_or_null(raw))
    if col.max_length is not None:
        conds.append(_too_long(col))
    if col.conversion == S.INTEGER:
        conds.append(present & ~P.integer_fits(raw, col.precision))
    if col.conversion == S.DECIMAL:
        conds.append(present & P.decimal_value(raw, col.precision, col.scale).isNull())
    if not conds:
        return None
    return reduce(lambda a, b: a | b, conds)


def breach_list(table: S.TableSpec = S.SALES) -> Column:
    """Array of 'field:rule' labels, in raw column order, for every breach of one row."""
    labels = [F.when(cond, F.lit(f"{c.source}:{rule}"))
              for c in table.columns for rule, cond in _breaches(c)]
    return F.filter(F.array(*labels), lambda x: x.isNotNull())


def is_flagged(table: S.TableSpec = S.SALES) -> Column:
    """True when a row breaks any key or contract rule.

    Nearly all numbers are plain, so the rules for numbers are only tried on rows where one isn't.
    """
    numbers = [c for c in table.columns if c.conversion in (S.INTEGER, S.DECIMAL) and c.max_length is None and c.precision > c.scale]
    flagged = reduce(lambda a, b: a | b, [cond for c in table.columns if c not in numbers and (cond := _any_breach(c)) is not None])
    if numbers:
        # Conditions in an array stay out of the generated code of the whole stage, which the JVM compiles only while it is short.
        flagged |= ~_plain_numbers(numbers) & F.exists(F.array(*map(_any_breach, numbers)), lambda breach: breach)
    return flagged


def _plain_numbers(columns: list[S.Column]) -> Column:
    """Each field is missing or so plain a number that it is sure to fit: one pattern over all fields, joined by bars.

    A bar inside a field is one too many, so such a row doesn't match.
    """
    patterns = [rf"(?:-?[0-9]{{1,{c.precision - c.scale}}}+" + (rf"(?:\.[0-9]{{1,{c.scale}}}+)?+" if c.scale else "") + ")?+" for c in columns]
    return F.concat_ws("|", *(F.coalesce(F.col(c.source), F.lit("")) for c in columns)).rlike("^" + r"\|".join(patterns) + r"\z")


def missing_key(table: S.TableSpec = S.SALES) -> Column:
    return P.is_blank_or_null(F.col(table.key.source))


def missing_key_gate(raw: DataFrame, table: S.TableSpec = S.SALES) -> DataFrame:
    """One row: records with a null or empty key, and all records."""
    return raw.agg(F.count_if(missing_key(table)).alias("missing"), F.count(F.lit(1)).alias("total"))


def outside_window(since: dt.date, until: dt.date, table: S.TableSpec = S.SALES) -> Column:
    """The date text's first ten characters sort outside [since, until] as plain text."""
    head = F.substring(F.coalesce(F.col(table.date.source), F.lit("")), 1, 10)
    return (head < F.lit(since.isoformat())) | (head > F.lit(until.isoformat()))


def out_of_window_audit(raw: DataFrame, since: dt.date, until: dt.date,
                        table: S.TableSpec = S.SALES) -> DataFrame:
    """One row: records whose date text lies outside the window, and all records."""
    return raw.agg(F.count_if(outside_window(since, until, table)).alias("outside"),
                   F.count(F.lit(1)).alias("total"))


def enforce_contract(raw: DataFrame, table: S.TableSpec = S.SALES) -> DataFrame:
    """One row per (raw field, rule) with at least one breach: rows and distinct keys.

    Breaching rows are rare, so the filter runs first and only those rows are
    exploded and shuffled.
    """
    key = table.key.source
    flagged = raw.where(is_flagged(table)).select(F.col(key).alias("_key"), breach_list(table).alias("_b"))
    exploded = flagged.select("_key", F.explode("_b").alias("_label"))
    parts = F.split("_label", ":")
    return (exploded
            .groupBy(parts.getItem(0).alias("column_name"), parts.getItem(1).alias("rule"))
            .agg(F.count(F.lit(1)).alias("violations"), F.count_distinct("_key").alias("keys")))


def batch_health(raw: DataFrame, since: dt.date | None = None, until: dt.date | None = None,
                 table: S.TableSpec = S.SALES) -> dict:
    """Counts a load needs before writing, from one aggregate pass over the batch."""
    aggs = [F.count(F.lit(1)).alias("total"),
            F.count_if(missing_key(table)).alias("missing"),
            F.count_if(is_flagged(table)).alias("flagged")]
    if since is not None:
        aggs.append(F.count_if(outside_window(since, until, table)).alias("outside"))
    row = raw.agg(*aggs).collect()[0]
    return row.asDict()


def gate(health: dict, table: S.TableSpec = S.SALES) -> None:
    """Raise before any write if the batch has missing keys or contract breaches."""
    if health["missing"]:
        raise BatchRejected(
            f"{health['missing']} of {health['total']} records are missing {table.key.source}")
    if health["flagged"]:
        raise BatchRejected(
            f"{health['flagged']} of {health['total']} records break the table contract")


def bad_number_quarantine(raw: DataFrame, table: S.TableSpec = S.SALES) -> DataFrame:
    """Raw rows with an invalid number field, unchanged, with the offending fields named."""
    bad = []
    for c in table.columns:
        if c.conversion == S.INTEGER:
            bad.append(F.when(~P.integer_valid(c.source), F.lit(c.source)))
        elif c.conversion == S.DECIMAL:
            bad.append(F.when(~P.decimal_valid(c.source, 12, 2), F.lit(c.source)))
    reason = F.concat_ws(",", *bad)
    return raw.withColumn("reason", reason).where(F.col("reason") != F.lit(""))


def quarantine_split(raw: DataFrame, table: S.TableSpec = S.SALES) -> tuple[DataFrame, DataFrame]:
    """(clean rows, flagged rows with a 'reasons' column) of a raw batch."""
    flag = is_flagged(table)
    clean = raw.where(~flag)
    flagged = raw.where(flag).withColumn("reasons", F.array_join(breach_list(table), ","))
    return clean, flagged
