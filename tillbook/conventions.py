"""Order statuses and default dates shared across jobs. Jobs accept the dates as arguments."""

from datetime import date

COMPLETED = "Completed"
CANCELLED = "Cancelled"
REFUNDED = "Refunded"
PENDING = "Pending"
SETTLED_STATUSES = (COMPLETED, CANCELLED, REFUNDED)
STATUSES = (*SETTLED_STATUSES, PENDING)

# Accounting close date. Orders dated later are data entry errors.
CLOSING_DATE = date(2025, 12, 31)

# Models are trained on data up to this date and evaluated on the following quarter.
TRAINING_CUTOFF = date(2025, 9, 30)

# Inclusive date range of the standard spend report.
PERIOD_START = date(2023, 6, 1)
PERIOD_END = date(2023, 12, 31)

DEFAULT_SEED = 42
