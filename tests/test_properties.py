"""Properties of the rollups on generated tickets."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from volumecast.operators import frames as fr
from volumecast.operators import rollup

GROUPS = ["Customer Service Queue 1", "Customer Service Queue 2", "customer service queue 1", "Billing", None]
ticket = st.tuples(
    st.one_of(st.none(), st.integers(1, 30)),
    st.sampled_from(GROUPS),
    st.one_of(st.none(), st.datetimes(dt.datetime(2022, 12, 25), dt.datetime(2023, 1, 10))),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ticket, max_size=40))
def test_queue_counts_add_up_and_partitioning_changes_nothing(spark, rows):
    df = spark.createDataFrame(rows, "ticket_id long, ticket_group string, created_time timestamp_ntz")
    daily = {r.day: r.y for r in rollup.daily_counts(df).collect()}
    by_queue = rollup.daily_counts_by_series(df).groupBy("day").agg(F.sum("y").alias("y"))
    assert {r.day: r.y for r in by_queue.collect()} == daily
    assert sum(daily.values()) == sum(1 for r in rows if r[0] is not None)
    shuffled = {r.day: r.y for r in rollup.daily_counts(df.repartition(7)).collect()}
    assert shuffled == daily
    vol = {r.series: r.cnt for r in rollup.series_volume(df).collect()}
    assert sum(vol.values()) == sum(daily.values())


def test_split_and_history(spark):
    days = [dt.date(2022, 12, 30) + dt.timedelta(days=k) for k in range(5)]
    daily = spark.createDataFrame([(d, 1) for d in days] + [(None, 4)], "day date, y long")
    train, test = fr.split_train_test(daily, (dt.date(2022, 12, 1), dt.date(2023, 1, 1)),
                                      (dt.date(2023, 1, 1), dt.date(2023, 1, 31)))
    assert {r.day for r in train.collect()} & {r.day for r in test.collect()} == {dt.date(2023, 1, 1)}
    assert fr.history_as_of(daily, dt.date(2023, 1, 1)).count() == 3
