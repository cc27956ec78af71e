"""Memory that encoding into pieces takes."""

import tracemalloc

import numpy as np
import pyarrow as pa

from volumecast.llm.piece_tokens import decode, default_model, encode, load_pieces
from volumecast.llm.words import text_bytes


def test_many_distinct_words_are_encoded_a_part_at_a_time():
    """Each worker of an executor encodes at the same time, so that their memory adds up."""
    letters = np.random.default_rng(1).choice(list("etaoinshr"), (60_000, 8))
    data, at = text_bytes(pa.array([" ".join(map("".join, letters))]))
    model = load_pieces(default_model())
    tracemalloc.start()
    pieces, counts = encode(model, data, at)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 120 * len(data)
    assert np.array_equal(decode(model, pieces, counts)[0], data)
