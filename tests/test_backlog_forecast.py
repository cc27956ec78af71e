"""The backlog forecast against counting ticket by ticket, on made-up tickets."""

import datetime as dt
import random

import pytest

from volumecast.functions.columns import day_of
from volumecast.operators.backlog import forecast_backlog, ticket_lifetimes

AS_OF = dt.date(2022, 3, 31)
SCHEMA = "ticket_id long, ticket_group string, created_time timestamp_ntz, resolved_time timestamp_ntz, loaded_at timestamp_ntz"


def made_up_tickets():
    rng = random.Random(8)
    rows = []
    for i in range(400):
        created = dt.datetime(2022, 1, 1) + dt.timedelta(hours=rng.randrange(90 * 24))
        resolved = created + dt.timedelta(hours=rng.randrange(-5, 900)) if rng.random() < 0.7 else None
        seen = created + dt.timedelta(days=rng.randrange(40))
        rows.append((i, rng.choice("ab"), created, resolved, seen))
        if i % 5 == 0:  # an earlier export of the same ticket, still open
            rows.append((i, "b", created, None, seen - dt.timedelta(days=1)))
    return rows + [(None, "a", created, None, seen), (999, "a", None, None, seen), (1000, "c", created, created, seen)]


def test_equals_counting_each_ticket(spark):
    rows = made_up_tickets()
    arrivals = [(s, AS_OF + dt.timedelta(days=k), f) for s, f in (("a", 3.5), ("b", None), ("c", 1.0)) for k in range(1, 11)]
    lifetimes = ticket_lifetimes(spark.createDataFrame(rows, SCHEMA)).where(day_of("created") <= AS_OF).withColumnRenamed("ticket_group", "series")
    found = forecast_backlog(lifetimes, spark.createDataFrame(arrivals, "series string, day date, forecast double"), AS_OF, 10)
    found = {(r.series, r.day): (r.carried_over, r.arriving, r.backlog) for r in found.collect()}

    latest = {}
    for row in rows:
        if row[0] is not None and (row[0] not in latest or row[4] > latest[row[0]][4]):
            latest[row[0]] = row
    expected = {}
    for series, rate in (("a", 3.5), ("b", 0), ("c", 1.0)):
        tickets = [(c.date(), r and r.date(), s.date()) for _, g, c, r, s in latest.values() if g == series and c]
        ages = [(max(((r or s) - c).days, 0), r is not None) for c, r, s in tickets]

        def share(age):
            product = 1.0
            for i in range(age + 1):
                at_risk = sum(a >= i for a, _ in ages)
                product *= 1 - sum(done and a == i for a, done in ages) / at_risk if at_risk else 1
            return product

        for k in range(1, 11):
            day = AS_OF + dt.timedelta(days=k)
            carried = sum(r > day if r else min(1, share((day - c).days) / share(max((s - c).days, 0))) for c, r, s in tickets)
            arriving = sum(rate * share(k - j) for j in range(1, k + 1))
            expected[series, day] = carried, arriving, carried + arriving
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        assert found[key] == pytest.approx(values), key
