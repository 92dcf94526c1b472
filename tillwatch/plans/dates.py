"""Default dates for the named queries, fixed so that results are reproducible.

The jobs in ``tillwatch.jobs`` default to the current date instead.
"""

import datetime as dt

AS_OF = dt.date(2024, 4, 13)

# Split dates: models train on earlier data and score data on or after these dates.
PREDICT_FROM = dt.date(2024, 3, 15)
PREDICT_ATTEMPTS_FROM = dt.date(2024, 3, 25)
