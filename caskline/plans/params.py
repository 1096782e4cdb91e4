"""Default parameters of the named queries.

The stored sales table is loaded up to 2025-06-30, so the daily pipeline's
next run, made on 2025-07-10, loads 2025-07-01 to 2025-07-09. Windowed
operators use a longer window ending on the same day, reaching back into
loaded months so that it both inserts new keys and updates stored ones.
"""

import datetime as dt

TODAY = dt.date(2025, 7, 10)
RUN_TS = dt.datetime(2025, 7, 10, 6, 0, 0)
SECOND_RUN_TS = dt.datetime(2025, 7, 11, 6, 0, 0)
WINDOW_SINCE = dt.date(2025, 4, 1)
WINDOW_UNTIL = dt.date(2025, 7, 9)
AS_OF = dt.datetime(2020, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
PAGE_OFFSET = 100
PAGE_LIMIT = 50
