"""Default dates for jobs. No job reads the system clock, so runs are reproducible."""

from datetime import date, datetime

AS_OF = date(2025, 9, 1)
RUN_TIMESTAMP = datetime(2025, 9, 1)
CLOSED_MONTH_END = date(2025, 8, 31)

REPORT_START = date(2023, 7, 1)
REPORT_END = date(2025, 6, 30)
