"""Fixed calendars and queue names used by the ticket jobs."""

from __future__ import annotations

from datetime import date

# US company holidays observed by the support organisation, 2021 to 2023
# (9 days in 2021, 8 in 2022 and 9 in 2023). They are the default holiday
# feature of the forecasters and of the holiday frames.
COMPANY_HOLIDAYS: tuple[date, ...] = tuple(
    date.fromisoformat(d)
    for d in (
        "2021-01-01", "2021-01-18", "2021-02-15", "2021-05-31", "2021-07-05",
        "2021-09-06", "2021-11-25", "2021-11-26", "2021-12-24",
        "2022-01-17", "2022-02-21", "2022-05-30", "2022-07-04", "2022-09-05",
        "2022-11-24", "2022-11-25", "2022-12-26",
        "2023-01-02", "2023-01-16", "2023-02-20", "2023-05-29", "2023-07-04",
        "2023-09-04", "2023-11-23", "2023-11-24", "2023-12-25",
    )
)

# The two queues that are forecast on their own; every other group, NULL
# included, is folded into OTHER_QUEUE. Matching is exact text.
NAMED_QUEUES: tuple[str, ...] = ("Customer Service Queue 1", "Customer Service Queue 2")
OTHER_QUEUE = "Other"
QUEUE_BUCKETS: tuple[str, ...] = NAMED_QUEUES + (OTHER_QUEUE,)

# Calendar code of the company calendar in a work-calendar table.
COMPANY_CALENDAR = "US-CORP"


def month_starts(first: date, last: date) -> list[date]:
    """First days of the months from ``first``'s month through ``last``."""
    out, d = [], date(first.year, first.month, 1)
    while d <= last:
        out.append(d)
        d = date(d.year + (d.month == 12), d.month % 12 + 1, 1)
    return out
