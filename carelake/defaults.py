"""Default date parameters for the built-in queries.

The dates are fixed so that queries over an archived data directory are reproducible.
"""

from datetime import date

TODAY = date(2023, 6, 30)
REPORT_WEEK = date(2022, 10, 28)
TRAINING_END = date(2022, 10, 14)
RESUBMISSION_DAY = date(2023, 7, 7)
WITHDRAWN_DAYS = (date(2022, 12, 16), date(2023, 4, 10), date(2023, 6, 5))
