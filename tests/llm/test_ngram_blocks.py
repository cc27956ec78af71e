"""Bounds and blocks of the n-gram similarity join, on random sets of n-gram hashes."""

import numpy as np
import pytest

from volumecast.llm.ngram_join import COARSE_BITS, block_keys, can_link, differing_bits, parities


def _keys(sets, percent):
    text, key = block_keys(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), percent)
    return [set(key[text == i].tolist()) for i in range(len(sets))]


@pytest.mark.parametrize("size", [9, 90, 900, 9000])
def test_linked_sets_share_a_block_and_unrelated_ones_do_not(size):
    grams = np.random.default_rng(size).integers(0, 2**63, 3 * size).astype(np.uint64)
    first, similar, unrelated = grams[:size], grams[size // 9:size + size // 9], grams[2 * size:]
    keys = _keys([first, similar, unrelated], 80)
    assert keys[0] & keys[1]
    assert not keys[0] & keys[2]


def test_parities_never_differ_in_more_bits_than_sets_in_ngrams():
    grams = np.random.default_rng(1).integers(0, 2**63, 3000).astype(np.uint64)
    for shift in (0, 1, 50, 1000):
        sets = [grams[:1000], grams[shift:shift + 1100]]
        packed = parities(np.concatenate(sets), np.array([0, 1000, 2100]), np.array([2 * COARSE_BITS, 4 * COARSE_BITS]))
        assert differing_bits(*packed.to_pylist()) <= len(set(sets[0].tolist()) ^ set(sets[1].tolist()))


@pytest.mark.parametrize("size", [300, 900])
def test_parities_within_blocks_tell_texts_just_below_the_bound(size):
    """Else a large group of texts that are similar, but not enough, leaves its blocks as all its pairs."""
    grams = np.random.default_rng(size).integers(0, 2**63, 2 * size).astype(np.uint64)
    shift = size * 15 // 100  # 74 % of the n-grams in common
    packed = parities(np.concatenate([grams[:size], grams[shift:size + shift]]), np.array([0, size, 2 * size]), np.full(2, COARSE_BITS))
    assert not can_link(np.array([size]), np.array([size]), np.array([differing_bits(*packed.to_pylist())]), 80)[0]
