"""DuckDB SQL that states what the typing, collapse and upsert operators return.

The library never runs this SQL; tests run it in DuckDB over the same Parquet
tables and compare. It is written independently of the Spark code: row_number
windows instead of max_by/min_by, json functions instead of from_json.
"""

from __future__ import annotations

import datetime as dt

from caskline import spec as S

_DEC = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def integer(x: str) -> str:
    t = f"trim({x}, ' ')"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END)"


def decimal(x: str, precision: int) -> str:
    t = f"trim({x}, ' ')"
    r = f"round(TRY_CAST({t} AS DECIMAL(38,18)), 2)"
    return (f"(CASE WHEN regexp_full_match({t}, '{_DEC}') AND abs({r}) < {10 ** (precision - 2)} "
            f"THEN CAST({r} AS DECIMAL({precision},2)) END)")


def sale_date(x: str) -> str:
    h = f"substr({x}, 1, 10)"
    return (f"(CASE WHEN regexp_full_match({h}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') AND substr({h}, 1, 4) <> '0000' "
            f"THEN CAST(try_strptime({h}, '%Y-%m-%d') AS DATE) END)")


def _number(s: str) -> str:
    d = f"CAST(TRY_CAST({s} AS DECIMAL(38,18)) AS VARCHAR)"
    return f"regexp_replace(regexp_replace({d}, '0+$', ''), '\\.$', '')"


def wkt(x: str) -> str:
    nums = "('BIGINT', 'UBIGINT', 'DOUBLE')"
    c0 = f"json_extract_string({x}, '$.coordinates[0]')"
    c1 = f"json_extract_string({x}, '$.coordinates[1]')"
    ok = (f"json_valid({x}) AND json_type({x}, '$.coordinates') = 'ARRAY' "
          f"AND json_array_length({x}, '$.coordinates') = 2 "
          f"AND json_type({x}, '$.coordinates[0]') IN {nums} AND json_type({x}, '$.coordinates[1]') IN {nums}")
    point = f"'POINT (' || {_number(c0)} || ' ' || {_number(c1)} || ')'"
    return f"(CASE WHEN starts_with({x}, '{{') THEN (CASE WHEN {ok} THEN {point} END) ELSE {x} END)"


def typed(alias: str | None = None, table: S.TableSpec = S.SALES) -> str:
    """Typed select list reading raw fields (optionally qualified by ``alias``)."""
    out = []
    for c in table.columns:
        x = f"{alias}.{c.source}" if alias else c.source
        if c.conversion == S.INTEGER:
            e = integer(x)
        elif c.conversion == S.DECIMAL:
            e = decimal(x, c.precision)
        elif c.conversion == S.DATE:
            e = sale_date(x)
        elif c.conversion == S.GEOJSON:
            e = wkt(x)
        else:
            e = x
        out.append(f"{e} AS {c.target}")
    return ",\n  ".join(out)


def _order(desc: bool, table: S.TableSpec = S.SALES) -> str:
    fields = [table.arrival_column] + table.raw_fields
    if desc:
        return ", ".join(f"{f} DESC NULLS LAST" for f in fields)
    return ", ".join(f"{f} ASC NULLS FIRST" for f in fields)


def collapsed(source: str, run_ts: dt.datetime, table: S.TableSpec = S.SALES,
              order_columns: list[str] | None = None) -> str:
    """SELECT of the typed, collapsed rows of ``source`` (a table or parenthesised query).

    Rows of a key are ranked by ``order_columns`` (default: arrival time, then
    the raw fields as text, nulls first).
    """
    key = table.key.source
    if order_columns:
        first_order = ", ".join(f"{c} ASC NULLS FIRST" for c in order_columns)
        last_order = ", ".join(f"{c} DESC NULLS LAST" for c in order_columns)
    else:
        first_order, last_order = _order(False, table), _order(True, table)
    mixed = []
    for c in table.columns:
        side = "l" if c.on_match == S.UPDATE else "f"
        mixed.append(f"{side}.{c.source} AS {c.source}")
    return f"""
SELECT {typed('m', table)},
  TIMESTAMP '{run_ts.isoformat(sep=' ')}' AS {table.stamp_column}
FROM (
  SELECT {', '.join(mixed)}
  FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {first_order}) AS rn
                       FROM {source} WHERE {key} IS NOT NULL AND {key} <> '') WHERE rn = 1) f
  JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {last_order}) AS rn
                       FROM {source} WHERE {key} IS NOT NULL AND {key} <> '') WHERE rn = 1) l
  USING ({key})
) m
"""


def window_rows(since: dt.date, until: dt.date, table: S.TableSpec = S.SALES) -> str:
    return (f"(SELECT * FROM sale_records WHERE {sale_date(table.date.source)} "
            f"BETWEEN DATE '{since}' AND DATE '{until}')")


def upserted(batch_sql: str, run_ts: dt.datetime, table: S.TableSpec = S.SALES, target: str = "sales_history") -> str:
    """SELECT of ``target`` after upserting the batch (a typed, one-row-per-key SELECT)."""
    key = table.key.target
    cols = []
    for c in table.columns:
        n = c.target
        if c.on_match == S.KEY:
            cols.append(f"coalesce(t.{n}, b.{n}) AS {n}")
        elif c.on_match == S.UPDATE:
            cols.append(f"CASE WHEN b.{key} IS NOT NULL THEN b.{n} ELSE t.{n} END AS {n}")
        else:
            cols.append(f"CASE WHEN t.{key} IS NOT NULL THEN t.{n} ELSE b.{n} END AS {n}")
    st = table.stamp_column
    cols.append(f"CASE WHEN b.{key} IS NOT NULL THEN b.{st} ELSE t.{st} END AS {st}")
    return f"""
SELECT {', '.join(cols)}
FROM {target} t FULL OUTER JOIN ({batch_sql}) b ON t.{key} = b.{key}
"""


def breaches(table: S.TableSpec = S.SALES) -> list[tuple[str, str, str]]:
    """(raw field, rule, SQL condition) for every contract rule."""
    out = []
    for c in table.columns:
        x = c.source
        present = f"({x} IS NOT NULL AND {x} <> '')"
        t = f"trim({x}, ' ')"
        if c.on_match == S.KEY:
            out.append((x, "missing", f"({x} IS NULL OR {x} = '')"))
        if c.max_length is not None:
            text = wkt(x) if c.conversion == S.GEOJSON else x
            out.append((x, "too_long", f"coalesce(length({text}) > {c.max_length}, false)"))
        if c.conversion == S.INTEGER:
            is_int = f"regexp_full_match({t}, '[+-]?[0-9]+')"
            wide = f"TRY_CAST({t} AS DECIMAL(38,0))"
            out.append((x, "not_integer", f"({present} AND NOT {is_int})"))
            out.append((x, "out_of_range",
                        f"({present} AND {is_int} AND ({wide} IS NULL OR abs({wide}) >= {10 ** c.precision}))"))
        if c.conversion == S.DECIMAL:
            numeric = f"regexp_full_match({t}, '{_DEC}')"
            out.append((x, "not_decimal", f"({present} AND NOT {numeric})"))
            out.append((x, "out_of_range", f"({present} AND {numeric} AND {decimal(x, c.precision)} IS NULL)"))
    return out


def flagged(table: S.TableSpec = S.SALES) -> str:
    """SQL condition: the row breaks some rule."""
    return "(" + " OR ".join(cond for _, _, cond in breaches(table)) + ")"


def contract_report(source: str = "sale_records", table: S.TableSpec = S.SALES) -> str:
    key = table.key.source
    parts = [f"SELECT '{f}' AS column_name, '{rule}' AS rule, count(*) AS violations, "
             f"count(DISTINCT {key}) AS keys FROM {source} WHERE {cond} HAVING count(*) > 0"
             for f, rule, cond in breaches(table)]
    return "\nUNION ALL\n".join(parts)


def page_records(where: str = "TRUE", table: S.TableSpec = S.SALES) -> str:
    """SELECT of the records of status-200 pages: page_id, fetched_at, record_pos and the raw fields."""
    fields = ", ".join(f"json_extract_string(p.l[i], '$.{f}') AS {f}" for f in table.raw_fields)
    return f"""
(SELECT p.page_id, p.fetched_at, CAST(i - 1 AS BIGINT) AS record_pos, {fields}
 FROM (SELECT *, CAST(json(body) AS JSON[]) AS l FROM feed_pages WHERE status_code = 200 AND {where}) p,
      LATERAL (SELECT unnest(generate_series(1, len(p.l))) AS i))
"""
