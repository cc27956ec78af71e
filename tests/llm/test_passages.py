"""The longest dense stretch of agreeing words, against trying every stretch."""

import random
import time

from volumecast.llm import decontamination
from volumecast.llm.decontamination import MIN_SHARE, longest_passage


def longest_by_trial(places):
    stretches = [(j - i + 1, -places[i]) for i in range(len(places)) for j in range(i, len(places))
                 if j - i + 1 >= MIN_SHARE * (places[j] - places[i] + 1)]
    return max(stretches, default=None)


def test_longest_passage_equals_trying_all(spark):
    rng = random.Random(11)
    rows = [(i, sorted(rng.sample(range(size), rng.randint(0, size)))) for i, size in enumerate(rng.choices(range(1, 60), k=400))]
    found = spark.createDataFrame(rows, "id int, same array<int>").select("id", longest_passage("same").alias("p")).collect()
    assert {r.id: r.p and tuple(r.p) for r in found} == {i: longest_by_trial(places) for i, places in rows}


def test_long_items_take_seconds(spark):
    """A made-up item of 10,000 words, copied with every tenth word replaced."""
    rng = random.Random(12)
    item = [f"w{rng.randrange(5000)}" for _ in range(10_000)]
    copy = [f"new{i}" if i % 10 == 7 else word for i, word in enumerate(item)]
    docs = spark.createDataFrame([(1, "before it " + " ".join(copy)), (2, " ".join(rng.sample(copy, 9000))), (3, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, " ".join(item))], "item_id long, text string")
    begun = time.monotonic()
    found = [tuple(r) for r in decontamination.find_leaks(docs, benchmark).collect()]
    assert found == [(1, 5, 9000, 2)]
    assert time.monotonic() - begun < 60
