"""Scanning documents for license notices, exact and with small errors.

Phrases are found where their words stand one after another.  Longer notices
may differ in some characters.  A notice with room for k errors is cut into
k + 1 pieces; wherever it occurs, at least one piece is unharmed, so an exact
search for all notices' pieces finds every candidate.  The regex library's
bounded-error matching then verifies the text around each one.

Many notices differ only in a version or a name.  These words are therefore
held against the text one by one, and where notices overlap the closest stays.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from functools import cache, lru_cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from meterflow.llm.staging import map_batches
from meterflow.llm.words import NON_ALNUM

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
"""Wording that names a license, and its label."""

NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit-notice",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "you can redistribute it and or modify it under the terms of the gnu general public license": "gpl-notice",
    "you can redistribute it and or modify it under the terms of the gnu lesser general public license": "lgpl-notice",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd-notice",
    "subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
    "permission to use copy modify and or distribute this software for any purpose": "isc-notice",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under a creative commons attribution": "cc-notice",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
"""Short notices in lower case without punctuation, and their labels."""

CHARACTERS_PER_ERROR = 12

TERMS = {"mit", "nc", "sa", "nd"}
"""Short words that tell licenses apart; like version numbers, they allow no error."""

NAMES = {"apache", "mozilla", "lesser", "affero", "library"}
"""Longer words that tell licenses apart; they may have up to two errors."""

_TOKEN = regex.compile(r"[0-9]+|[^ 0-9]+")
_NAMES = {name: regex.compile(f"(?:{name}){{e<=2}}") for name in sorted(NAMES)}
_PLAIN = bytes(32 if b in NON_ALNUM and not 65 <= b <= 90 else b + 32 * (65 <= b <= 90) for b in range(256))


class Span(NamedTuple):
    label: str
    first_word: int
    n_words: int
    errors: int
    size: int


@lru_cache(100_000)
def _told_by(token: str) -> str | None:
    """The version, term or name that a word stands for, if any; version 2.0 is version 2."""
    if token in TERMS or (token.isdigit() and token.strip("0")):
        return token
    return next((name for name, pattern in _NAMES.items() if abs(len(token) - len(name)) <= 2 and pattern.fullmatch(token)), None)


def _telling_words(text: str) -> list[str]:
    return [word for word in map(_told_by, _TOKEN.findall(text)) if word]


class Scan(NamedTuple):
    n_words: int
    places: list[tuple[int, str]]  # word where a phrase begins, label
    notices: list[Span]


class Scanner:
    """Finds phrases and notices in one text at a time."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, str]):
        self.phrases = {f" {phrase} ".encode(): label for phrase, label in phrases.items()}
        self.notices = []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for i, (notice, label) in enumerate(notices.items()):
            errors = len(notice) // CHARACTERS_PER_ERROR
            cuts = [len(notice) * k // (errors + 1) for k in range(errors + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(notice[a:b], []).append((i, a))
            self.notices.append((regex.compile(f"(?b)(?:{regex.escape(notice)}){{e<={errors}}}"), len(notice), errors, label, _telling_words(notice)))
        self.pieces = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self.pieces.add_word(piece, (len(piece), owners))
        self.pieces.make_automaton()

    def scan(self, text: str | None) -> Scan:
        words = (text or "").encode().translate(_PLAIN).split()
        if not words:
            return Scan(0, [], [])
        line = b" " + b" ".join(words) + b" "
        places = []
        for phrase, label in self.phrases.items():
            at, word, counted = line.find(phrase), 0, 0
            while at >= 0:
                word += line.count(b" ", counted, at)
                counted = at
                places.append((word, label))
                at = line.find(phrase, at + 1)
        return Scan(len(words), places, self._notices(line.decode("latin-1")))

    def _notices(self, line: str) -> list[Span]:
        found, ends, failed = [], {}, set()
        for end, (size, owners) in self.pieces.iter(line):
            for i, offset in owners:
                pattern, length, errors, label, telling = self.notices[i]
                begin = end + 1 - size - offset
                if begin + errors < ends.get(i, 0) or (i, begin) in failed:
                    continue  # inside a match, or in line with a candidate already read
                match = pattern.search(line, max(ends.get(i, 0), begin - errors), begin + length + errors)
                if match:
                    # Whole words, so that version 2 isn't found in version 21.
                    first = line.rfind(" ", 0, match.start() + 1) + 1
                    last = match.end() if line[match.end() - 1] == " " else line.index(" ", match.end())
                if not match or _telling_words(line[first:last]) != telling:
                    failed.add((i, begin))
                else:
                    ends[i] = match.end()
                    found.append((sum(match.fuzzy_counts) / length, -length, first, last, label, sum(match.fuzzy_counts)))
        kept: list[tuple[int, int]] = []
        spans = {}
        for _, size, first, last, label, errors in sorted(found):
            at = bisect(kept, (first, last))
            if (at == 0 or kept[at - 1][1] <= first) and (at == len(kept) or last <= kept[at][0]):
                kept.insert(at, (first, last))
                spans[first] = label, len(line[first:last].split()), errors, -size
        out, word, counted = [], -1, 0
        for first, _ in kept:
            word += line.count(" ", counted, first)
            counted = first
            label, n_words, errors, size = spans[first]
            out.append(Span(label, word, n_words, errors, size))
        return out


@cache
def _scanner(phrases: tuple, notices: tuple) -> Scanner:
    return Scanner(dict(phrases), dict(notices))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Per document: ``n_words``, the ``places`` of phrases and the ``notices`` found, with their errors.

    Words are counted from 0.  A null or empty text has none and nothing is
    found in it.  Overlapping phrases are all reported; of overlapping notices,
    the one with the fewest errors for its length.  Other columns are ignored.
    """
    given = tuple(phrases.items()), tuple(notices.items())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _scanner(*given)
        place = pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))
        span = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("errors", pa.int64()), ("size", pa.int64())]))
        for batch in batches:
            scans = [scanner.scan(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([s.n_words for s in scans], pa.int64()), pa.array([[{"word": w, "label": x} for w, x in sorted(s.places)] for s in scans], place), pa.array([[n._asdict() for n in s.notices] for s in scans], span)],
                ["doc_id", "n_words", "places", "notices"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), scan,
                       f"doc_id {kind}, n_words long, places array<struct<word: long, label: string>>, "
                       "notices array<struct<label: string, first_word: long, n_words: long, errors: long, size: long>>")
