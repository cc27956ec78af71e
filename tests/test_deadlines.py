"""Chances of a missed deadline, on made-up tickets."""

import datetime as dt
import math
import random

from volumecast.operators.deadlines import miss_probabilities, ticket_deadlines

SINCE = dt.datetime(2023, 10, 1)
SCHEMA = ("ticket_id long, priority string, source string, type string, ticket_group string, product string, category string, "
          "requester_type string, state string, created_time timestamp_ntz, due_by_time timestamp_ntz, "
          "resolved_time timestamp_ntz, loaded_at timestamp_ntz")


def ticket(i, loaded, due=None, resolved=None, priority=None, group=None, created=None):
    return (i, priority, None, None, group, None, None, None, None, created, due, resolved, loaded)


def test_outcome_of_the_last_export(spark):
    before, after, day = SINCE - dt.timedelta(days=9), SINCE, dt.timedelta(days=1)
    rows = [
        ticket(1, before, due=before, resolved=before + day), ticket(1, after, due=after, resolved=after - day),  # not new: judged before
        ticket(2, after, due=after, resolved=after), ticket(2, after, due=after, resolved=after + day),  # same load: later resolution
        ticket(3, after, due=after - day), ticket(4, after, due=after + day), ticket(5, after, resolved=after),
        ticket(6, after, due=after, resolved=after + day), ticket(6, after + day, due=after, resolved=after),
        ticket(None, after, due=after, resolved=after),
    ]
    found = ticket_deadlines(spark.createDataFrame(rows, SCHEMA), SINCE)
    assert {r.ticket_id: (r.new, r.missed) for r in found.collect()} == {
        1: (False, True), 2: (True, True), 3: (True, True), 4: (True, None), 5: (True, None), 6: (True, False)}


def test_learns_more_than_the_share_of_each_priority(spark):
    rng = random.Random(5)
    rows, truth = [], {}
    for i in range(4000):
        priority, group = rng.choice(["Low", "High", None]), rng.choice("abcd")
        chance = {"Low": 0.2, "High": 0.7, None: 0.5}[priority] + (0.25 if group == "a" else -0.1)
        missed = rng.random() < chance
        created = SINCE - dt.timedelta(days=40 if i < 3000 else 2, hours=rng.randrange(24))
        due = created + dt.timedelta(hours=8)
        rows.append(ticket(i, created + dt.timedelta(days=3), due, due + dt.timedelta(hours=1 if missed else -1), priority, group, created))
        truth[i] = priority, missed
    rows += [ticket(9000, SINCE), ticket(9001, SINCE, priority="never seen", group="é" * 5000)]
    found = {r.ticket_id: r for r in miss_probabilities(ticket_deadlines(spark.createDataFrame(rows, SCHEMA), SINCE)).collect()}
    assert found.keys() == {*range(3000, 4000), 9000, 9001}
    assert all(0 < r.miss_probability < 1 for r in found.values())

    def loss(chances):
        return -sum(math.log(p if truth[i][1] else 1 - p) for i, p in chances.items()) / len(chances)

    past = {p: [missed for i, (q, missed) in truth.items() if i < 3000 and p == q] for p in ("Low", "High", None)}
    shares = {i: sum(past[truth[i][0]]) / len(past[truth[i][0]]) for i in range(3000, 4000)}
    assert loss({i: found[i].miss_probability for i in shares}) < loss(shares)


def test_no_earlier_tickets(spark):
    rows = spark.createDataFrame([ticket(1, SINCE)], SCHEMA)
    assert [round(r.miss_probability, 6) for r in miss_probabilities(ticket_deadlines(rows, SINCE)).collect()] == [0.5]
    assert miss_probabilities(ticket_deadlines(rows.limit(0), SINCE)).count() == 0
