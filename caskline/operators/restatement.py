"""How far late deliveries restate a month's sales after its books have closed.

Every month closes at an instant of its own, so "as known at close" is a different state of
the feed for each. Reading the feed once is enough: what matters of a key's deliveries is the
last one before each closing. These are at most one a month; a record was the state of its
key at all closings from its own period up to that of the next record.

Any field can break a tie, so finding the last record sorts whole records. They are spread by
key first, over more tasks the more records there are, so a task's share stays the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskline import spec as S
from caskline.functions import parsing as P
from caskline.operators.checks import missing_key
from caskline.operators.collapse import arrival_order

CLOSING_DAY = 11        # of the following month, at 00:00 UTC
RECORDS_PER_TASK = 250_000


def _month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date)


def first_closing(landed: Column | str) -> Column:
    """Number of the month in which books first close at or after an arrival."""
    day = F.date_from_unix_date(F.floor((F.unix_micros(landed) - 1) / F.lit(86_400_000_000)).cast("int"))     # UTC
    return _month_number(day) + (F.dayofmonth(day) >= CLOSING_DAY).cast("int")


def restated_months(raw: DataFrame, table: S.TableSpec = S.SALES) -> DataFrame:
    """(sale_month, dollars_at_close, dollars_now, restated_lines) of each month with a record in either state.

    A key's state is its last arrival by then. ``restated_lines`` counts the keys that lie in
    the month in one state only, or with other dollars. Records without a key or a readable
    date belong to no month.
    """
    key, dollars = table.key.source, next(c for c in table.columns if c.target == "sale_dollars")
    last = F.max_by(F.struct(F.col(table.date.source).alias("date"), F.col(dollars.source).alias("dollars")), arrival_order(table))
    following = F.lead("closing").over(Window.partitionBy(key).orderBy("closing"))
    tasks = max(raw.sparkSession.sparkContext.defaultParallelism, -(-raw.count() // RECORDS_PER_TASK))
    records = raw.where(~missing_key(table)).select(*table.raw_fields, table.arrival_column).repartition(tasks, key)
    states = (records.groupBy(key, first_closing(table.arrival_column).alias("closing")).agg(last.alias("last"))
              .withColumn("next", following)
              .select(key, "closing", "next", P.sale_date("last.date").alias("date"),
                      P.decimal_value("last.dollars", dollars.precision, dollars.scale).alias("dollars"))
              .where(F.col("date").isNotNull()))
    closes = _month_number(F.col("date")) + 1
    at_close = (F.col("closing") <= closes) & (F.col("next").isNull() | (closes < F.col("next")))
    now = F.col("next").isNull()
    lines = states.groupBy(key, P.month_of("date").alias("sale_month")).agg(
        F.max(F.when(at_close, F.struct("dollars"))).alias("then"), F.max(F.when(now, F.struct("dollars"))).alias("now"))

    def total(state: str) -> Column:
        return F.coalesce(F.sum(f"{state}.dollars"), F.lit(0)).cast("decimal(22,2)")

    return (lines.where(F.col("then").isNotNull() | F.col("now").isNotNull()).groupBy("sale_month")
            .agg(total("then").alias("dollars_at_close"), total("now").alias("dollars_now"),
                 F.count_if(~F.col("then").eqNullSafe(F.col("now"))).alias("restated_lines")))
