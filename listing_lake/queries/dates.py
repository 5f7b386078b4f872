"""Defaults for the queries' date parameters. They are fixed so that results do not depend on the current date."""

from datetime import date

# The day after the last cataloged date, and the week before it.
REPORT_DATE = date(2024, 2, 1)
LAST_WEEK = (date(2024, 1, 25), date(2024, 1, 31))
MONTHLY_RUN_DATES = (
    date(2023, 11, 1),
    date(2023, 12, 1),
    date(2024, 1, 1),
    REPORT_DATE,
)

# Dates within the week of uncataloged data, and the day after that week.
REPROCESS_DATE = date(2024, 2, 3)
RESTART_DATE = date(2024, 2, 4)
UPDATE_DATE = date(2024, 2, 8)
