"""Licence scans with a generalised suffix automaton of licence words.

The words of all templates go into one suffix automaton.  A text is streamed
through it word by word, which yields matching statistics: the longest run of
words that ends here and stands in some template.  Runs that cannot grow are
chained per template, in the order of both text and template, into covered
spans.  Short phrases that name a licence are read off the same pass: one ends
at a word when the automaton's state contains it whole.

Templates are short notices and openings.  Licences of one family differ in a
few words there, such as NonCommercial or Lesser, so a notice counts only if
it has the same of these words as its template.  Whole licence texts are found
by the share of their short word windows that a document holds, in any order;
of texts that are nearly the same, the best covered one counts.

Words are those of `words.words_of`.  Null and empty texts have no words and
no licence.  Texts of any length are scanned whole.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable
from importlib import resources

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneytrail.llm.words import words_of

#: Phrases that name a licence by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Passages by which the licence texts and notices themselves are known.
TEMPLATES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    "apache-2": "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "gpl": "This work is licensed under the GNU General Public License",
    "gpl-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "lgpl-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "agpl-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by-nc": "This work is licensed under a Creative Commons Attribution-NonCommercial License",
    "cc-by": "This work is licensed under a Creative Commons Attribution License",
    "cc-by-sa": "This work is licensed under a Creative Commons Attribution-ShareAlike License",
    "cc-by-nd": "This work is licensed under a Creative Commons Attribution-NoDerivatives License",
    "cc-by-nc-sa": "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike License",
    "cc-by-nc-nd": "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives License",
    "lgpl": "This work is licensed under the GNU Lesser General Public License",
    "agpl": "This work is licensed under the GNU Affero General Public License",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "unlicense": "This is free and unencumbered software released into the public domain",
}
#: Words that tell the licences of a family apart, by what they stand for.
DISTINGUISHING = {
    **dict.fromkeys([b"noncommercial", b"non", b"commercial"], "nc"),
    **dict.fromkeys([b"sharealike", b"share", b"alike"], "sa"),
    **dict.fromkeys([b"noderivatives", b"noderivs", b"no", b"derivatives", b"derivs", b"derivative"], "nd"),
    b"lesser": "lesser",
    b"affero": "affero",
}
#: Shortest run of words that takes part in a chain, widest gap inside one, and the share of a template that makes a match.
LEAST_RUN, WIDEST_GAP, LEAST_COVER = 3, 8, 0.8
#: Words of a window of a whole text.
WINDOW = 4

RESULT = (
    "struct<n_words: bigint, phrases: array<struct<start: bigint, label: string>>, "
    "spans: array<struct<start: bigint, end: bigint, label: string, cover: double>>>"
)


def licence_texts() -> dict[str, str]:
    """Whole licence texts by file name: the label, then the version if there are several."""
    files = resources.files("moneytrail.llm").joinpath("licence_texts").iterdir()
    return {f.name: f.read_text("utf-8") for f in sorted(files, key=lambda f: f.name) if f.name.endswith(".txt")}


def _marks(words: list[bytes]) -> set[str]:
    # The Lesser licence was the Library one before.
    library = any(pair == (b"gnu", b"library") for pair in zip(words, words[1:], strict=False))
    return {DISTINGUISHING[w] for w in words if w in DISTINGUISHING} | ({"lesser"} if library else set())


class WholeTexts:
    """Windows of whole licence texts, and the texts that hold them."""

    def __init__(self, texts: dict[str, str]):
        self.windows: dict[bytes, set[str]] = defaultdict(set)
        own = {name: set(self._windows(words_of(text))) for name, text in texts.items()}
        for name, windows in own.items():
            for window in windows:
                self.windows[window].add(name)
        self.sizes = {name: len(windows) for name, windows in own.items()}
        self.alike = {a: [b for b in own if a != b and len(own[a] & own[b]) >= LEAST_COVER * min(len(own[a]), len(own[b]))] for a in own}

    @staticmethod
    def _windows(words: list[bytes]) -> list[bytes]:
        return [b" ".join(window) for window in zip(*(words[i:] for i in range(WINDOW)), strict=False)]

    def scan(self, words: list[bytes]) -> list[dict]:
        """From the first to the last window of every text that is covered, unless a text much like it is covered better."""
        if len(words) < LEAST_COVER * min(self.sizes.values(), default=0):
            return []
        places: dict[bytes, tuple[int, int]] = {}
        for i, window in enumerate(self._windows(words)):
            if window in self.windows:
                places[window] = (places.get(window, (i, i))[0], i + WINDOW)
        covers = Counter(name for window in places for name in self.windows[window])
        shares = {name: n / self.sizes[name] for name, n in covers.items()}
        out = []
        for name, share in shares.items():
            if share >= LEAST_COVER and all(share >= shares.get(other, 0) for other in self.alike[name]):
                starts, ends = zip(*(place for window, place in places.items() if name in self.windows[window]), strict=True)
                out.append({"start": min(starts), "end": max(ends), "label": name.split(".")[0], "cover": share})
        return out


class LicenceAutomaton:
    """Suffix automaton over the words of phrases and templates; whole texts are looked up beside it."""

    def __init__(self, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES, whole: dict[str, str] | None = None):
        self.whole = WholeTexts(licence_texts() if whole is None else whole)
        self.words: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.length, self.link = [0], [-1]
        texts = [(words_of(p), None) for p in phrases] + [(words_of(t), label) for label, t in templates.items()]
        self.sizes = {label: len(words) for words, label in texts if label}
        self.marks = {label: _marks(words_of(t)) for label, t in templates.items()}
        ends: list[tuple[int, str, int]] = []
        last_states = []
        for words, label in texts:
            state = 0
            for i, word in enumerate(words):
                state = self._extend(state, self.words.setdefault(word, len(self.words)))
                if label:
                    ends.append((state, label, i + 1))
            last_states.append(state)
        #: For each state, where its words end in each template, and the phrases that it contains as a suffix.
        self.places: list[dict[str, set[int]]] = [defaultdict(set) for _ in self.next]
        for state, label, end in ends:
            self.places[state][label].add(end)
        self.phrases: list[list[tuple[int, str]]] = [[] for _ in self.next]
        for (phrase, label), state in zip(phrases.items(), last_states, strict=False):
            self.phrases[state].append((len(words_of(phrase)), label))
        by_length = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        for state in reversed(by_length):
            for label, found in self.places[state].items():
                self.places[self.link[state]][label] |= found
        for state in by_length:
            self.phrases[state] = self.phrases[state] + self.phrases[self.link[state]]

    def _extend(self, last: int, word: int) -> int:
        """Add `word` after the state `last`; return the state of the longer text."""
        if (old := self.next[last].get(word)) is not None:
            return old if self.length[old] == self.length[last] + 1 else self._split(last, word, old)
        new = self._state(self.length[last] + 1, {})
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at < 0:
            self.link[new] = 0
        else:
            old = self.next[at][word]
            self.link[new] = old if self.length[old] == self.length[at] + 1 else self._split(at, word, old)
        return new

    def _state(self, length: int, arcs: dict[int, int]) -> int:
        self.next.append(arcs)
        self.length.append(length)
        self.link.append(0)
        return len(self.next) - 1

    def _split(self, at: int, word: int, old: int) -> int:
        """Part the shorter texts of state `old` from the longer ones."""
        new = self._state(self.length[at] + 1, dict(self.next[old]))
        self.link[new], self.link[old] = self.link[old], new
        while at >= 0 and self.next[at].get(word) == old:
            self.next[at][word] = new
            at = self.link[at]
        return new

    def scan(self, text: str | None) -> tuple[int, list[dict], list[dict]]:
        """Number of words, phrases with their first words, and covered template spans."""
        words = words_of(text)
        found, runs = self._runs(words)
        return len(words), found, self._spans(words, runs)

    def _runs(self, words: list[bytes]) -> tuple[list[dict], list[tuple[int, int, int]]]:
        """Phrases, and runs of words that cannot grow: first word, length and state."""
        state = length = 0
        arcs, sizes, links, phrases = self.next, self.length, self.link, self.phrases
        found, runs = [], []
        numbers = list(map(self.words.get, words))
        for i, word in enumerate(numbers):
            if word is None and not length:
                continue
            if (after := arcs[state].get(word)) is None:
                if length >= LEAST_RUN:
                    runs.append((i - length, length, state))
                while state and word not in arcs[state]:
                    state = links[state]
                    length = sizes[state]
                if (after := arcs[state].get(word)) is None:
                    length = 0
                    continue
            state, length = after, length + 1
            for size, label in phrases[state]:
                if size <= length:
                    found.append({"start": i + 1 - size, "label": label})
        if length >= LEAST_RUN:
            runs.append((len(words) - length, length, state))
        return found, runs

    def _spans(self, words: list[bytes], runs: list[tuple[int, int, int]]) -> list[dict]:
        """Notices with the distinguishing words of their template, and whole texts."""
        spans = self.whole.scan(words)
        for span in self._chains(runs):
            end = span["end"]
            while end < len(words) and words[end] in DISTINGUISHING:
                end += 1
            if _marks(words[span["start"] : end]) == self.marks[span["label"]]:
                spans.append(span)
        return sorted(spans, key=lambda s: (s["start"], s["label"]))

    def _chains(self, runs: list[tuple[int, int, int]]) -> list[dict]:
        """Spans in which a template is covered by runs in its own order."""
        out = []
        for label, size in self.sizes.items():
            chain: tuple[int, int, int, int] | None = None  # first word, end, end in the template, words covered
            for start, length, state in runs:
                ends = self.places[state].get(label)
                if not ends:
                    continue
                best = None
                if chain and start - chain[1] <= WIDEST_GAP:
                    # Runs may overlap in the text; only words beyond the chain are new.
                    new = min(length, start + length - chain[1])
                    later = [e for e in ends if e - new >= chain[2]]
                    if new > 0 and later:
                        best = (chain[0], start + length, min(later), chain[3] + new)
                if best is None:
                    out.extend(self._span(chain, label, size))
                    best = (start, start + length, min(ends), length)
                chain = best
            out.extend(self._span(chain, label, size))
        return sorted(out, key=lambda s: (s["start"], s["label"]))

    @staticmethod
    def _span(chain: tuple[int, int, int, int] | None, label: str, size: int) -> Iterable[dict]:
        if chain and chain[3] >= LEAST_COVER * size:
            yield {"start": chain[0], "end": chain[1], "label": label, "cover": min(1.0, chain[3] / size)}


def scan_licences(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES, whole: dict[str, str] | None = None) -> DataFrame:
    """Add `licences` to documents with a `text`: n_words, phrases and spans; an input column of that name is replaced.

    whole: whole licence texts by name, by default those of `licence_texts`.
    """
    shared = docs.sparkSession.sparkContext.broadcast(LicenceAutomaton(phrases, templates, whole))

    @F.pandas_udf(RESULT)
    def scan(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.scan(t) for t in texts], columns=["n_words", "phrases", "spans"])

    return docs.withColumn("licences", scan("text"))
