"""Column expressions and fixed calendars."""

from volumecast.functions.calendar import (
    COMPANY_CALENDAR, COMPANY_HOLIDAYS, NAMED_QUEUES, OTHER_QUEUE, QUEUE_BUCKETS,
)
from volumecast.functions.columns import (
    day_of, holiday_flag, midnight_of, queue_bucket, round_to_long,
)

__all__ = [
    "COMPANY_CALENDAR", "COMPANY_HOLIDAYS", "NAMED_QUEUES", "OTHER_QUEUE", "QUEUE_BUCKETS",
    "day_of", "holiday_flag", "midnight_of", "queue_bucket", "round_to_long",
]
