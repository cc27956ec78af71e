"""Licence notices in texts, found with a suffix automaton of the licence wording.

Reading a text word by word through the automaton gives, at each word, the longest run
ending there that occurs in any template (the matching statistics). Long matches are then
chained in template order into covered spans."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from volumecast.llm.words import NOT_ALPHANUMERIC, hash_words, lower_ascii, split_words, text_slices

#: Phrases that name a licence, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Wording of common licence notices, with their labels.
TEMPLATES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files the software to deal in the software without restriction"),
    ("mit", "released under the mit license"),
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
            "general public license as published by the free software foundation"),
    ("gpl", "licensed under the gnu general public license version 3"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met"),
    ("cc-by", "licensed under cc by 4 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
)
#: Shortest match to chain, widest gap between chained matches (words), and the share of a
#: template that they must cover.
MIN_MATCH, MAX_GAP, MIN_SHARE = 3, 5, 0.75

SCHEMA = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
          "labels string, score double, spans array<struct<label:string,start:long,end:long,share:double>>")


class SuffixAutomaton:
    """All runs of words of several sequences. `places[s]` holds (sequence, end) of each
    occurrence of the runs of state s."""

    def __init__(self, sequences: list[list[int]]) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.places: list[set[tuple[int, int]]] = [set()]
        for number, sequence in enumerate(sequences):
            last = 0
            for end, word in enumerate(sequence, 1):
                last = self._extend(last, word)
                self.places[last].add((number, end))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.places[self.link[state]] |= self.places[state]

    def _state(self, length: int, edges: dict[int, int], link: int) -> int:
        self.next.append(edges)
        self.link.append(link)
        self.length.append(length)
        self.places.append(set())
        return len(self.next) - 1

    def _split(self, parent: int, word: int) -> int:
        """The state of `parent`'s longest run plus `word`, split off where longer runs share it."""
        target = self.next[parent][word]
        if self.length[target] == self.length[parent] + 1:
            return target
        copy = self._state(self.length[parent] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while parent >= 0 and self.next[parent].get(word) == target:
            self.next[parent][word] = copy
            parent = self.link[parent]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def match(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """(state, length) of the longest run that ends at each word."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            yield state, length


class LicenseScanner:
    def __init__(self) -> None:
        entries = [*((label, phrase) for phrase, label in PHRASES.items()), *TEMPLATES]
        self.labels = [label for label, _ in entries]
        vocabulary = sorted({word for _, text in entries for word in text.split()})
        ids = {word: i for i, word in enumerate(vocabulary)}
        sequences = [[ids[word] for word in text.split()] for _, text in entries]
        self.sizes = [len(s) for s in sequences]
        self.automaton = SuffixAutomaton(sequences)
        hashes = hash_words(vocabulary)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        #: By state: the phrases that its runs end with, with their lengths.
        self.phrases: list[list[tuple[int, int]]] = [[] for _ in self.automaton.places]
        for state in sorted(range(1, len(self.phrases)), key=self.automaton.length.__getitem__):
            link = self.automaton.link[state]
            own = {(p, end) for p, end in self.automaton.places[state]
                   if p < len(PHRASES) and end == self.sizes[p] == self.automaton.length[state]}
            self.phrases[state] = sorted(own | set(self.phrases[link]))

    def word_ids(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.order[at], -1)

    def read(self, words: list[int], start: int) -> tuple[list[tuple[int, int]], list[tuple[int, int, int, int]]]:
        """(word, phrase) of each phrase, and (template, start in template, start, end) of
        each match that cannot be extended."""
        named, matches = [], []
        held = (0, 0)
        for at, (state, length) in enumerate([*self.automaton.match(words), (0, 0)], start):
            if held[1] >= MIN_MATCH and length <= held[1]:
                matches += [(t, end - held[1], at - held[1], at) for t, end in self.automaton.places[held[0]]
                            if t >= len(PHRASES)]
            named += [(at + 1 - size, p) for p, size in self.phrases[state] if size <= length]
            held = (state, length)
        return named, matches

    def chain(self, matches: list[tuple[int, int, int, int]]) -> list[dict]:
        """Spans in which matches of one template, in its order, cover enough of it."""
        spans, open_chain = [], None
        for template, source, start, end in [*sorted(matches, key=lambda m: (m[0], m[2])), (-1, 0, 0, 0)]:
            if open_chain and open_chain["t"] == template and source >= open_chain["source"] \
                    and 0 <= start - open_chain["end"] <= MAX_GAP:
                open_chain |= {"source": source + end - start, "end": end, "n": open_chain["n"] + end - start}
                continue
            if open_chain and open_chain["n"] >= MIN_SHARE * self.sizes[open_chain["t"]]:
                spans.append({"label": self.labels[open_chain["t"]], "start": open_chain["start"],
                              "end": open_chain["end"], "share": open_chain["n"] / self.sizes[open_chain["t"]]})
            open_chain = {"t": template, "source": source + end - start, "start": start, "end": end, "n": end - start}
        return spans


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    scanner, phrase_labels = LicenseScanner(), list(PHRASES.values())
    for rows, data, at in text_slices(batches):
        words = split_words(lower_ascii(data), at, NOT_ALPHANUMERIC)
        ids, text = scanner.word_ids(words.hash), words.text_of_word()
        known = np.flatnonzero(ids >= 0)
        breaks = np.flatnonzero((np.diff(known) > 1) | (np.diff(text[known]) > 0)) + 1
        starts, ends = np.concatenate([[0], breaks]), np.concatenate([breaks, [len(known)]])
        named: dict[int, list] = {}
        matches: dict[int, list] = {}
        for i in np.flatnonzero(ends - starts > 1):
            run = known[starts[i]:ends[i]]
            doc = int(text[run[0]])
            found = scanner.read(ids[run].tolist(), int(run[0] - words.first[doc]))
            for held, new in zip((named, matches), found, strict=True):
                if new:
                    held.setdefault(doc, []).extend(new)
        out = []
        for doc, (doc_id, n) in enumerate(zip(rows.column("doc_id").to_pylist(), np.diff(words.first).tolist(), strict=True)):
            phrases, spans = named.get(doc, []), scanner.chain(matches.get(doc, []))
            base = {phrase_labels[p] for _, p in phrases}
            places = [word for word, _ in phrases]
            out.append((doc_id, n, len(places), min(places, default=None), max(places, default=None),
                        ",".join(sorted(base)), ",".join(sorted(base | {s["label"] for s in spans})),
                        max([1.0 * bool(base), *(s["share"] for s in spans)]), spans))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), ARROW_TYPES, strict=True)],
                                         names=[c.split()[0] for c in SCHEMA.split(", ")])


ARROW_TYPES = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64()] + [
    pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("share", pa.float64())]))]


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licences that each document names or quotes.

    `n_base` counts the places of the known phrases, `first_word` and `last_word` are the
    smallest and largest of them (null if none), `spans` are the stretches of words that
    follow a template, and `score` is 1 for a named licence, else the largest share of a
    template found. A null or empty text gives a row without words and labels."""
    return docs.select("doc_id", "text").mapInArrow(_scan, SCHEMA)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences of every document."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
