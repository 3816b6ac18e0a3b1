"""Default parameter values for plans."""

from datetime import date, datetime

from daybook.model import Period

TODAY = date(2019, 6, 5)
PERIOD = Period(datetime(2019, 6, 1, 14), datetime(2019, 6, 5, 14))
USER_ID = 1

# Last refresh date, for plans that use a stale summary.
LAST_REFRESH = date(2019, 6, 3)

# Number of micro-batches used to replay a stored table through a streaming job.
NUM_BATCHES = 3
