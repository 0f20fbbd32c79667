"""Default job arguments.

Jobs never read the system clock: the run time is always passed in, so every run is reproducible. Jobs that read a
directory of tables default to the dates of the ``wholesale_daily`` feed, whose history ends on 2020-02-29.
"""

from datetime import date, datetime

FEED = "wholesale_daily"

# The source has no sales before this date; a feed without a watermark starts here.
FIRST_SALE_DATE = date(2012, 1, 1)

# Number of records in a full page from the source API.
PAGE_SIZE = 10_000

YEAR_END_RUN = datetime(2020, 1, 1, 6)
LATEST_RUN = datetime(2020, 3, 1, 6)
TODAY = LATEST_RUN.date()
YESTERDAY = date(2020, 2, 29)
