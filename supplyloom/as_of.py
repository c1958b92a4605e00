"""Default as-of dates for jobs. Scheduled runs pass their own."""

from datetime import date

# The first accounting month and the current open month.
FIRST_MONTH = "2022-01"
CURRENT_MONTH = "2025-12"

# Start dates (Sundays) of the last week with complete order data and of the first forecast week.
LAST_COMPLETE_WEEK = date(2025, 12, 21)
FIRST_FORECAST_WEEK = date(2025, 11, 30)

# The lateness model is trained on receipts before this date and evaluated on later orders.
LATENESS_CUTOFF = date(2025, 7, 1)
