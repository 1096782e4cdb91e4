"""Named queries over the landed raw feed (``sale_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caskline import spec as S
from caskline.operators import checks as C
from caskline.operators import feed as FD
from caskline.operators.collapse import collapse_duplicate_keys as _collapse
from caskline.operators.normalize import date_window_filter as _window
from caskline.operators.normalize import normalize_records as _normalize
from caskline.plans import params, sales_sql
from caskline.plans.tables import read


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "sale_records")


def normalize_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _normalize(_raw(spark, tables_dir), params.RUN_TS)


def parse_integers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FD.parse_integers(_raw(spark, tables_dir))


PARSE_INTEGERS_SQL = """
WITH t AS (SELECT DISTINCT raw_text FROM (
    SELECT pack AS raw_text FROM sale_records UNION ALL SELECT bottle_volume_ml FROM sale_records
    UNION ALL SELECT sale_bottles FROM sale_records))
SELECT raw_text,
       CASE WHEN regexp_full_match(trim(raw_text, ' '), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(raw_text, ' ') AS BIGINT) END AS value,
       raw_text IS NULL OR raw_text = ''
         OR (regexp_full_match(trim(raw_text, ' '), '[+-]?[0-9]+')
             AND TRY_CAST(trim(raw_text, ' ') AS BIGINT) IS NOT NULL) AS valid
FROM t
"""


def parse_decimals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FD.parse_decimals(_raw(spark, tables_dir))


PARSE_DECIMALS_SQL = """
WITH t AS (SELECT DISTINCT raw_text FROM (
    SELECT state_bottle_cost AS raw_text FROM sale_records UNION ALL SELECT state_bottle_retail FROM sale_records
    UNION ALL SELECT sale_dollars FROM sale_records UNION ALL SELECT sale_liters FROM sale_records
    UNION ALL SELECT sale_gallons FROM sale_records)),
p AS (SELECT raw_text,
        CASE WHEN regexp_full_match(trim(raw_text, ' '), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN round(CAST(TRY_CAST(trim(raw_text, ' ') AS DOUBLE) AS DECIMAL(38,6)), 2) END AS v
      FROM t)
SELECT raw_text, CASE WHEN abs(v) < 10000000000 THEN CAST(v AS DECIMAL(12,2)) END AS value,
       raw_text IS NULL OR raw_text = '' OR abs(v) < 10000000000 AS valid
FROM p
"""


def parse_sale_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FD.parse_sale_date(_raw(spark, tables_dir))


PARSE_SALE_DATE_SQL = """
SELECT DISTINCT date AS raw_text,
       CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
             AND substr(date, 1, 4) <> '0000'
            THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS sale_date
FROM sale_records
"""


def geojson_to_wkt(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FD.geojson_to_wkt(_raw(spark, tables_dir))


def missing_key_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.missing_key_gate(_raw(spark, tables_dir))


MISSING_KEY_GATE_SQL = """
SELECT count(*) FILTER (WHERE invoice_line_no IS NULL OR invoice_line_no = '') AS missing, count(*) AS total
FROM sale_records
"""


def out_of_window_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.out_of_window_audit(_raw(spark, tables_dir), params.WINDOW_SINCE, params.WINDOW_UNTIL)


OUT_OF_WINDOW_AUDIT_SQL = """
SELECT count(*) FILTER (WHERE substr(coalesce(date, ''), 1, 10) < '2025-04-01'
                           OR substr(coalesce(date, ''), 1, 10) > '2025-07-09') AS outside,
       count(*) AS total
FROM sale_records
"""


def enforce_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.enforce_contract(_raw(spark, tables_dir))


def date_window_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _window(_raw(spark, tables_dir), params.WINDOW_SINCE, params.WINDOW_UNTIL)


def collapse_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _collapse(_raw(spark, tables_dir), params.RUN_TS)


def bad_number_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.bad_number_quarantine(_raw(spark, tables_dir))


def null_rate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FD.null_rate_report(_raw(spark, tables_dir))


def exact_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FD.exact_duplicate_report(_raw(spark, tables_dir))


EXACT_DUPLICATE_REPORT_SQL = """
WITH per_row AS (SELECT invoice_line_no, count(*) AS n FROM sale_records GROUP BY ALL)
SELECT invoice_line_no, sum(n)::BIGINT AS rows, count(*) AS distinct_rows, (sum(n) - count(*))::BIGINT AS extra_rows
FROM (SELECT invoice_line_no, count(*) AS n FROM sale_records
      GROUP BY invoice_line_no, date, store, name, address, city, zipcode, store_location, county_number,
               county, category, category_name, vendor_no, vendor_name, itemno, im_desc, pack,
               bottle_volume_ml, state_bottle_cost, state_bottle_retail, sale_bottles, sale_dollars,
               sale_liters, sale_gallons, landed_at) g
GROUP BY invoice_line_no HAVING sum(n) > count(*)
"""


def conflicting_key_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FD.conflicting_key_versions(_raw(spark, tables_dir))


def bad_date_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FD.bad_date_report(_raw(spark, tables_dir))


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FD.late_arrival_profile(_raw(spark, tables_dir))


def daily_volume_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FD.daily_volume_anomaly(_raw(spark, tables_dir))


def ordered_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FD.ordered_page(_raw(spark, tables_dir), params.WINDOW_SINCE, params.WINDOW_UNTIL,
                           params.PAGE_OFFSET, params.PAGE_LIMIT)


def sales_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FD.sales_as_of(_raw(spark, tables_dir), params.AS_OF)


def load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FD.load_reconciliation(_raw(spark, tables_dir), read(spark, tables_dir, "sales_history"))


NORMALIZE_RECORDS_SQL = f"""
SELECT {sales_sql.typed()}, TIMESTAMP '{params.RUN_TS.isoformat(sep=' ')}' AS _loaded_at FROM sale_records
"""

GEOJSON_TO_WKT_SQL = f"""
SELECT DISTINCT store_location AS raw_text, {sales_sql.wkt('store_location')} AS wkt FROM sale_records
"""

DATE_WINDOW_FILTER_SQL = f"SELECT * FROM {sales_sql.window_rows(params.WINDOW_SINCE, params.WINDOW_UNTIL)}"

COLLAPSE_DUPLICATE_KEYS_SQL = sales_sql.collapsed("sale_records", params.RUN_TS)

ENFORCE_CONTRACT_SQL = sales_sql.contract_report()

BAD_NUMBER_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT *, concat_ws(',',
    CASE WHEN NOT ({sales_sql.integer('pack')} IS NOT NULL OR pack IS NULL OR pack = '') THEN 'pack' END,
    CASE WHEN NOT ({sales_sql.integer('bottle_volume_ml')} IS NOT NULL OR bottle_volume_ml IS NULL
                   OR bottle_volume_ml = '') THEN 'bottle_volume_ml' END,
    CASE WHEN NOT ({sales_sql.decimal('state_bottle_cost', 12)} IS NOT NULL OR state_bottle_cost IS NULL
                   OR state_bottle_cost = '') THEN 'state_bottle_cost' END,
    CASE WHEN NOT ({sales_sql.decimal('state_bottle_retail', 12)} IS NOT NULL OR state_bottle_retail IS NULL
                   OR state_bottle_retail = '') THEN 'state_bottle_retail' END,
    CASE WHEN NOT ({sales_sql.integer('sale_bottles')} IS NOT NULL OR sale_bottles IS NULL
                   OR sale_bottles = '') THEN 'sale_bottles' END,
    CASE WHEN NOT ({sales_sql.decimal('sale_dollars', 12)} IS NOT NULL OR sale_dollars IS NULL
                   OR sale_dollars = '') THEN 'sale_dollars' END,
    CASE WHEN NOT ({sales_sql.decimal('sale_liters', 12)} IS NOT NULL OR sale_liters IS NULL
                   OR sale_liters = '') THEN 'sale_liters' END,
    CASE WHEN NOT ({sales_sql.decimal('sale_gallons', 12)} IS NOT NULL OR sale_gallons IS NULL
                   OR sale_gallons = '') THEN 'sale_gallons' END) AS reason
  FROM sale_records) WHERE reason <> ''
"""

NULL_RATE_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {f} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE {f} = '') AS empties, "
    f"count(*) FILTER (WHERE {f} IS NULL) / count(*) AS null_rate, "
    f"count(*) FILTER (WHERE {f} = '') / count(*) AS empty_rate FROM sale_records"
    for f in S.SALES.raw_fields)

BAD_DATE_REPORT_SQL = f"""
SELECT strftime(timezone('UTC', landed_at), '%Y-%m') AS landed_month, count(*) AS rows,
       count(*) FILTER (WHERE {sales_sql.sale_date('date')} IS NULL) AS bad_dates,
       count(*) FILTER (WHERE {sales_sql.sale_date('date')} IS NULL) / count(*) AS bad_share
FROM sale_records GROUP BY 1
"""

LATE_ARRIVAL_PROFILE_SQL = f"""
WITH r AS (SELECT {sales_sql.sale_date('date')} AS d,
                  CAST(timezone('UTC', landed_at) AS DATE) - {sales_sql.sale_date('date')} AS lag
           FROM sale_records)
SELECT strftime(d, '%Y-%m') AS sale_month, count(*) AS rows, count(*) FILTER (WHERE lag <= 2) AS on_time,
       count(*) FILTER (WHERE lag BETWEEN 3 AND 40) AS late, count(*) FILTER (WHERE lag > 40) AS very_late,
       CAST(max(lag) AS INTEGER) AS max_lag
FROM r WHERE d IS NOT NULL GROUP BY 1
"""

DAILY_VOLUME_ANOMALY_SQL = f"""
WITH c AS (SELECT {sales_sql.sale_date('date')} AS sale_date, count(*) AS records FROM sale_records
           WHERE {sales_sql.sale_date('date')} IS NOT NULL GROUP BY 1),
a AS (SELECT c.sale_date, c.records,
             (SELECT avg(p.records) FROM c p WHERE p.sale_date BETWEEN c.sale_date - 30 AND c.sale_date - 1) AS avg_prior
      FROM c)
SELECT sale_date, records, avg_prior, records / avg_prior AS ratio FROM a
WHERE avg_prior IS NOT NULL AND records > 3 * avg_prior
"""

LOAD_RECONCILIATION_SQL = f"""
WITH f AS (SELECT DISTINCT invoice_line_no AS k, {sales_sql.sale_date('date')} AS sale_date FROM sale_records
           WHERE invoice_line_no IS NOT NULL AND invoice_line_no <> '' AND {sales_sql.sale_date('date')} IS NOT NULL),
fp AS (SELECT sale_date, count(*) AS feed_keys,
              count(*) FILTER (WHERE k NOT IN (SELECT invoice_item_number FROM sales_history)) AS missing_in_table
       FROM f GROUP BY 1),
tp AS (SELECT sale_date, count(DISTINCT invoice_item_number) AS table_keys FROM sales_history
       WHERE sale_date IS NOT NULL GROUP BY 1)
SELECT coalesce(fp.sale_date, tp.sale_date) AS sale_date, coalesce(feed_keys, 0) AS feed_keys,
       coalesce(table_keys, 0) AS table_keys, coalesce(missing_in_table, 0) AS missing_in_table
FROM fp FULL OUTER JOIN tp ON fp.sale_date = tp.sale_date
"""

SALES_AS_OF_SQL = f"""
WITH src AS (SELECT * FROM sale_records WHERE landed_at <= TIMESTAMPTZ '{params.AS_OF.isoformat()}'),
c AS ({sales_sql.collapsed('src', params.RUN_TS)}),
l AS (SELECT invoice_line_no AS invoice_item_number, max(landed_at) AS landed_at FROM src
      WHERE invoice_line_no IS NOT NULL AND invoice_line_no <> '' GROUP BY 1)
SELECT c.* EXCLUDE (_loaded_at), l.landed_at FROM c JOIN l USING (invoice_item_number)
"""

ORDERED_PAGE_SQL = f"""
WITH w AS (SELECT *, {sales_sql.sale_date('date')} AS d FROM sale_records
           WHERE {sales_sql.sale_date('date')} BETWEEN DATE '{params.WINDOW_SINCE}' AND DATE '{params.WINDOW_UNTIL}'),
o AS (SELECT row_number() OVER (ORDER BY d, invoice_line_no NULLS FIRST, landed_at NULLS FIRST,
        date NULLS FIRST, store NULLS FIRST, name NULLS FIRST, address NULLS FIRST, city NULLS FIRST,
        zipcode NULLS FIRST, store_location NULLS FIRST, county_number NULLS FIRST, county NULLS FIRST,
        category NULLS FIRST, category_name NULLS FIRST, vendor_no NULLS FIRST, vendor_name NULLS FIRST,
        itemno NULLS FIRST, im_desc NULLS FIRST, pack NULLS FIRST, bottle_volume_ml NULLS FIRST,
        state_bottle_cost NULLS FIRST, state_bottle_retail NULLS FIRST, sale_bottles NULLS FIRST,
        sale_dollars NULLS FIRST, sale_liters NULLS FIRST, sale_gallons NULLS FIRST) - 1 AS position, * EXCLUDE (d)
      FROM w)
SELECT * FROM o WHERE position >= {params.PAGE_OFFSET} AND position < {params.PAGE_OFFSET + params.PAGE_LIMIT}
"""


_OTHER_FIELDS = [f for f in S.SALES.raw_fields if f != "invoice_line_no"]

CONFLICTING_KEY_VERSIONS_SQL = f"""
SELECT invoice_line_no,
       count(DISTINCT struct_pack({', '.join(_OTHER_FIELDS)})) AS versions,
       count(*) AS rows, min(landed_at) AS first_landed, max(landed_at) AS last_landed,
       concat_ws(',', {', '.join(f"CASE WHEN count(DISTINCT {f}) + CAST(count(*) FILTER (WHERE {f} IS NULL) > 0 AS INTEGER) > 1 THEN '{f}' END" for f in _OTHER_FIELDS)}) AS changed_fields
FROM sale_records WHERE invoice_line_no IS NOT NULL AND invoice_line_no <> ''
GROUP BY invoice_line_no
HAVING count(DISTINCT struct_pack({', '.join(_OTHER_FIELDS)})) >= 2
"""
