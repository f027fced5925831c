"""Identifying the languages of a text as a mixture.

Each word has a likelihood under every language from its character trigrams.
Expectation-maximisation finds the proportions of languages under which the
text as a whole is likeliest.  A language stays in the text's set only if
leaving it out costs more likelihood than a parameter is worth.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.staging import map_batches, staged
from meterflow.llm.training import SAMPLE, held_out
from meterflow.llm.words import NON_ALNUM, Words, pieces, words_of
from meterflow.operators.joins import join_dimension

GRAMS = 1 << 16
CELLS = 8_000_000  # likelihoods held at a time, of 4 bytes, however long a text is and however many languages there are
UNKNOWN = "und"
_STEPS = 8


class Languages(NamedTuple):
    """The learned languages and, for every trigram, its log likelihood under each."""

    names: list[str]
    grams: np.ndarray


def _trigrams(words: Words, lo: int, hi: int, room: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The trigram around each byte of the words ``lo`` to ``hi``, at most ``room`` bytes at a time.

    Each part comes with its first word and where the words in it begin; it may
    go on with a word of the part before.  Bytes between words have a trigram of
    their own that says nothing.
    """
    letter = np.arange(256, dtype=np.uint32)
    letter[65:91] += 32
    letter[list(NON_ALNUM)] = 0
    last = int(words.starts[hi]) if hi < len(words.starts) else int(words.starts[-1]) + words.tail
    for at in range(int(words.starts[lo]), last, room):
        end = min(at + room, last)
        first, after = np.searchsorted(words.starts, (at, end), side="right")
        begins = words.starts[first - (words.starts[first - 1] == at) : after] - at
        text = np.zeros(end - at + 2, np.uint32)
        near = words.data[max(at - 1, 0) : end + 1]
        text[(at == 0) : (at == 0) + len(near)] = letter[near]
        before, own, behind = text[:-2].copy(), text[1:-1], text[2:].copy()
        # Words end where the next begins, even without a byte between them, as at the end of a text.
        before[begins[begins < end - at]] = 0
        behind[begins[begins > 0] - 1] = 0
        if end == last:
            behind[-1] = 0
        code = (before * np.uint32(0x9E3779B1) + own * np.uint32(0x85EBCA6B) + behind * np.uint32(0xC2B2AE35)) >> np.uint32(16)
        code[own == 0] = GRAMS
        begins = begins[begins < end - at]
        goes_on = not len(begins) or begins[0] > 0
        yield int(first) - 1, np.concatenate(([0], begins)) if goes_on else begins, code


def learn_languages(docs: DataFrame, fold: int = 2, folds: int = 4, sample: int = SAMPLE) -> Languages:
    """Count trigrams in at most about ``sample`` documents with a known language outside the held-out fold.

    Each language has an equal part of the sample, so that a rare one is learned too.
    """
    usable = docs.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(fold, folds))
    sizes = staged(usable.groupBy("lang").agg(F.count("*").alias("documents")), "languages")
    part = sample / max(1, sizes.count())
    chosen = join_dimension(usable, sizes, "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(part) / F.col("documents") * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            for words in words_of(batch["text"], NON_ALNUM):
                for row in np.flatnonzero(np.diff(words.splits)).tolist():
                    own = counts.setdefault(langs[words.row + row], np.zeros(GRAMS, np.int64))
                    for _, _, code in _trigrams(words, words.splits[row], words.splits[row + 1], CELLS):
                        own += np.bincount(code, minlength=GRAMS + 1)[:GRAMS]
        for lang, own in counts.items():
            held = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(held), pa.string()), pa.array(held), pa.array(own[held])], ["lang", "gram", "n"])

    rows = map_batches(chosen.select("lang", "text"), count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(rows["lang"].unique())
    counts = np.full((GRAMS, len(names)), 0.5)
    counts[rows["gram"], np.searchsorted(names, rows["lang"])] += rows["n"]
    # The last row stands for the blanks between words, which say nothing.
    return Languages(names, np.vstack((np.log(counts / counts.sum(axis=0)), np.zeros(len(names)))).astype(np.float32))


def _likelihoods(words: Words, lo: int, hi: int, languages: Languages) -> np.ndarray:
    """How likely each of the words ``lo`` to ``hi`` is under every language, against its likeliest one."""
    out = np.zeros((hi - lo, len(languages.names)), np.float32)
    for first, begins, code in _trigrams(words, lo, hi, max(1, CELLS // len(languages.names))):
        out[first - lo : first - lo + len(begins)] += np.add.reduceat(languages.grams[code], begins, axis=0)
    return np.exp(np.maximum(out - out.max(axis=1, keepdims=True), -30))


def _word_kinds(words: Words, lo: int, hi: int, room: int, languages: Languages) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Likelihoods of a long text's different words and how often each occurs, at most about twice ``room`` of them at a time."""
    none = np.zeros(0, np.uint64), np.zeros((0, len(languages.names)), np.float32), np.zeros(0)
    seen, likely, times = none
    for at in range(lo, hi, room):
        end = min(at + room, hi)
        own, first, n = np.unique(words.hashes[at:end], return_index=True, return_counts=True)
        likely = np.concatenate((likely, _likelihoods(words, at, end, languages)[first]))
        seen, kept, place = np.unique(np.concatenate((seen, own)), return_index=True, return_inverse=True)
        likely, times = likely[kept], np.bincount(place, np.concatenate((times, n)))
        if len(seen) > room:
            yield likely, times
            seen, likely, times = none
    if len(seen):
        yield likely, times


def _settle(words: Words, edges: np.ndarray, room: int, languages: Languages) -> np.ndarray:
    """The languages' proportions in texts that begin at the words ``edges``: several texts of ``room`` words in all, or one of any length.

    A text with more than ``room`` different words is read anew on each pass
    over it instead of being held.
    """
    n, count = np.diff(edges), len(languages.names)
    lo, hi = int(edges[0]), int(edges[-1])
    if hi - lo <= room:
        held = [(_likelihoods(words, lo, hi, languages), np.ones(hi - lo))]
        begins, owners = edges[:-1] - lo, np.repeat(np.arange(len(n)), n)
    else:
        held = list(islice(_word_kinds(words, lo, hi, room, languages), 2))
        held = held if len(held) == 1 else None
        begins, owners = np.zeros(1, np.int64), np.zeros(2 * room, np.int64)

    def passes() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for likely, times in held or _word_kinds(words, lo, hi, room, languages):
            yield likely, times, owners[: len(likely)]

    def improve(share: np.ndarray) -> np.ndarray:
        for _ in range(_STEPS):
            total = np.zeros(share.shape)
            for likely, times, owner in passes():
                part = likely * share[owner]
                part *= (times / part.sum(axis=1))[:, None]
                total += np.add.reduceat(part, begins, axis=0)
            share = (total / n[:, None]).astype(np.float32)
        return share

    def fit(shares: list[np.ndarray], wanted: list[np.ndarray]) -> list[np.ndarray]:
        """For each of the ``shares``, the log likelihood of the texts for which it is wanted."""
        out = [np.zeros(len(n)) for _ in shares]
        for likely, times, owner in passes():
            for total, share, some in zip(out, shares, wanted):
                at = np.flatnonzero(some[owner])
                total += np.bincount(owner[at], times[at] * np.log(np.einsum("wl,wl->w", likely[at], share[owner[at]])), len(n))
        return out

    share = improve(np.full((len(n), count), 1 / count, np.float32))
    if count == 1:
        return share
    kept = np.arange(count) == share.argmax(axis=1)[:, None]
    # A language that accounts for less than half a word can't be worth a parameter.
    open_ = ~kept & (share * n[:, None] > 0.5)
    some = np.flatnonzero(open_.any(axis=0))
    without = [np.maximum(np.where(np.arange(count) == k, 0, share) / np.maximum(1 - share[:, k : k + 1], 1e-9), 1e-12).astype(np.float32) for k in some]
    whole, *less = fit([share, *without], [open_.any(axis=1), *open_[:, some].T])
    for k, fitted in zip(some, less):
        kept[:, k] |= open_[:, k] & (whole - fitted > np.log(n + 1.0))
    share = np.where(kept, share + 1e-6, 0)
    return improve((share / share.sum(axis=1, keepdims=True)).astype(np.float32))


def mixtures(words: Words, languages: Languages) -> tuple[np.ndarray, np.ndarray]:
    """For each text with words, its row and its languages' proportions; a language outside its set has 0."""
    full = np.flatnonzero(np.diff(words.splits))
    edges = np.append(words.splits[full], len(words.starts))
    room = max(1, CELLS // len(languages.names))
    shares = [_settle(words, edges[lo : hi + 1], room, languages) for lo, hi in pieces(edges, room)]
    return full, np.concatenate(shares) if shares else np.zeros((0, len(languages.names)))


def _has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def identify(docs: DataFrame, languages: Languages, fold: int = 2, folds: int = 4) -> DataFrame:
    """Per document: the main language ``lang_pred``, its proportion ``score``, and all its ``languages``.

    A null text and one without any letter get ``und`` and a score of 0, and so
    does every text if no language was learned.  Other columns are ignored.
    """
    names = np.array([*languages.names, UNKNOWN], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch["text"], NON_ALNUM):
                size = len(words.splits) - 1
                best, score, sets = np.full(size, len(names) - 1), np.zeros(size), [[] for _ in range(size)]
                rows, share = mixtures(words, languages) if languages.names else (np.zeros(0, np.int64), None)
                for i, row in enumerate(rows.tolist()):
                    if _has_letter(batch["text"][words.row + row].as_py()):
                        best[row] = share[i].argmax()
                        score[row] = min(1.0, float(share[i].max()))
                        sets[row] = [names[k] for k in np.argsort(-share[i]) if share[i][k] > 0]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][words.row : words.row + size], pa.array(names[best], pa.string()), pa.array(score), pa.array(sets, pa.list_(pa.string()))],
                    ["doc_id", "lang_pred", "score", "languages"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = map_batches(docs.select("doc_id", "text"), predict, f"doc_id {kind}, lang_pred string, score double, languages array<string>")
    return found.select("doc_id", held_out(fold, folds).alias("held_out"), "lang_pred", "score", "languages")
