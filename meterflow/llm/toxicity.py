"""Scoring toxic language: a lexicon met through Levenshtein automata, and the context of each match.

The lexicon is learned from labelled documents: whole words, and stems that
share their endings with other words.  Its terms form a trie, and the automata
of all terms run over the trie at once, as one machine whose states are worked
out when first needed.  A word within one edit of a term is a misspelling,
unless documents without toxic language use it too.

What a match counts for depends on its context window: inside quotation marks,
near words that report speech, alone, or among other matches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.staging import map_batches, staged
from meterflow.llm.training import SAMPLE, held_out, labelled_sample
from meterflow.llm.words import NON_ALNUM, words_of

WINDOW = 12  # words on either side that make a match's context
_REPORTING = re.compile(rb"\b(said|says|wrote|called|quoted?|reads?|term|word|sagte|schrieb|a dit|dijo)\b", re.IGNORECASE)
_OPEN, _CLOSE = "“„«".encode(), "”»".encode()
_BREAKS = re.compile(b"[" + re.escape(NON_ALNUM) + b"]")
_SLOTS = 1 << 18
_FUZZY = 5  # letters from which a term may be misspelled
_BITS = {"word": 0, "stem": 1, "misspelled": 2}


class LexiconMachine:
    """Finds which lexicon term a word matches, letter by letter.

    A state is the set of trie nodes that the letters so far can have reached,
    each with the edits spent.  Two neighbouring letters that changed places are
    one edit; between them, the letter still to come stands for the edits.
    """

    def __init__(self, words: list[str], stems: list[str], known: frozenset[str] = frozenset()):
        self.known = known
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[str | None] = [None]
        self.sizes = [0]
        for kind, terms in (("stem", stems), ("word", words)):
            for term in terms:
                node = 0
                for letter in term:
                    if letter not in self.children[node]:
                        self.children[node][letter] = len(self.children)
                        self.children.append({})
                        self.ends.append(None)
                        self.sizes.append(self.sizes[node] + 1)
                    node = self.children[node][letter]
                self.ends[node] = self.ends[node] or kind
        self.steps: dict[tuple[frozenset, str], frozenset] = {}
        self.start = self._closed({(0, 0)})

    def _closed(self, state: set[tuple[int, int | str]]) -> frozenset[tuple[int, int | str]]:
        """Add the nodes reached by leaving out a term's next letter."""
        left_out = {(child, 1) for node, edits in state if not edits for child in self.children[node].values()}
        return frozenset(state | left_out)

    def _step(self, state: frozenset[tuple[int, int | str]], letter: str) -> frozenset[tuple[int, int | str]]:
        reached = set()
        for node, edits in state:
            if isinstance(edits, str):
                if letter == edits:
                    reached.add((node, 1))
                continue
            if letter in self.children[node]:
                reached.add((self.children[node][letter], edits))
            if not edits:
                reached.add((node, 1))
                reached |= {(child, 1) for child in self.children[node].values()}
                reached |= {(self.children[child][letter], due) for due, child in self.children[node].items() if letter in self.children[child]}
        return self._closed(reached)

    def match(self, word: str) -> str | None:
        """``word``, ``stem`` or ``misspelled``, or nothing."""
        state = self.start
        for letter in word:
            key = (state, letter)
            state = self.steps.get(key)
            if state is None:
                if len(self.steps) > 200_000:
                    self.steps.clear()
                state = self.steps[key] = self._step(key[0], letter)
            if not state:
                return None
            if any(not edits and self.ends[node] == "stem" for node, edits in state):
                return "stem"
        ends = {edits for node, edits in state if self.ends[node] == "word" and edits in (0, 1) and (not edits or self.sizes[node] >= _FUZZY)}
        if 0 in ends:
            return "word"
        return "misspelled" if ends and word not in self.known else None


class Lexicon(NamedTuple):
    words: list[str]
    stems: list[str]
    known: frozenset[str]


def _vocabulary(texts: DataFrame) -> DataFrame:
    """Each word with the numbers of toxic and of clean texts that hold it.

    Texts with the same label and the same set of words are copies of one text
    and count once; else every word of an often copied toxic text would look toxic.
    """
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = texts.select("label", F.array_distinct(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")).alias("words"))
    once = split.groupBy("label", F.xxhash64(F.sort_array("words"))).agg(F.first("words").alias("words"))
    words = once.select("label", F.explode("words").alias("word")).where("word <> ''")
    return words.groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))


def learn_lexicon(texts: DataFrame) -> Lexicon:
    """Words and stems that labelled ``texts`` hold far more often if they are toxic.

    A term's evidence is the log likelihood ratio of its share of toxic texts
    against the overall share, and must stand out among all words.
    """
    words = staged(_vocabulary(texts), "vocabulary")
    n, toxic = texts.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < toxic < n:
        return Lexicon([], [], frozenset())
    share = toxic / n
    least = float(np.log(max(1, words.count())) + 3)
    p = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    evidence = F.col("toxic") * F.log(p / share) + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - p) / (1 - share))).otherwise(0)
    strong = (p > 0.8) & (evidence > least)
    prefixes = words.withColumn("word", F.explode(F.transform(F.sequence(F.lit(4), F.lit(7)), lambda k: F.when(k < F.length("word"), F.substring(F.col("word"), F.lit(1), k)))))
    stems = prefixes.where("word is not null").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.count("*").alias("forms"))
    chosen: list[str] = []
    for (stem,) in stems.where(strong & (F.col("forms") >= 4) & (p > 0.97)).select("word").orderBy(F.length("word"), "word").toLocalIterator():
        if not any(stem.startswith(s) for s in chosen):
            chosen.append(stem)
    # A stem matches exactly only; its forms are terms too, so that their misspellings are found.
    toxic_words = words.where(p > 0.8).select("word", strong).orderBy("word").toLocalIterator()
    whole = [w for w, stands_out in toxic_words if stands_out or w.startswith(tuple(chosen))]

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = LexiconMachine(whole, [])
        for batch in batches:
            yield batch.filter(pa.array([machine.match(w) == "misspelled" for w in batch["word"].to_pylist()], pa.bool_()))

    known = map_batches(words.where("clean > 0").select("word"), near, "word string").toPandas()["word"]
    return Lexicon(whole, chosen, frozenset(known))


class Scanner:
    """Finds a batch's matches; words that match nothing are remembered by hash."""

    def __init__(self, lexicon: Lexicon):
        self.machine = LexiconMachine(*lexicon)
        # Bytes that decide a match: the longest term and a few letters more, of up to four bytes each.
        self.reach = 4 * (max(self.machine.sizes) + 4)
        self.plain = np.zeros(_SLOTS, np.uint64)
        self.kinds: dict[int, int] = {}

    def _kind(self, data: np.ndarray, start: int, after: int) -> int:
        """The kind of match of the word at ``start``, or -1; the next word, perhaps of another text, begins at ``after``."""
        word = _BREAKS.split(data[start : min(after, start + self.reach)].tobytes(), maxsplit=1)[0].decode("utf-8", "ignore")
        return _BITS.get(self.machine.match(re.sub("[A-Z]", lambda m: m[0].lower(), word)), -1)

    def features(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Piece by piece, a row for each text: matches by kind and context, and how dense they are."""
        for words in words_of(column, NON_ALNUM):
            h = words.hashes
            slot = h & np.uint64(_SLOTS - 1)
            open_ = np.flatnonzero(self.plain[slot] != h)
            new, first, back = np.unique(h[open_], return_index=True, return_inverse=True)
            kinds = np.full(len(new), -1)
            after = np.append(words.starts[1:], words.starts[-1:] + words.tail)
            for i, (x, at, end) in enumerate(zip(new.tolist(), words.starts[open_[first]].tolist(), after[open_[first]].tolist())):
                kinds[i] = self.kinds[x] if x in self.kinds else self._kind(words.data, at, end)
                if kinds[i] >= 0:
                    self.kinds[x] = kinds[i]
            plain = new[kinds < 0]
            self.plain[plain & np.uint64(_SLOTS - 1)] = plain
            own = kinds[back] if len(new) else np.zeros(0, np.int64)
            hits, kind = open_[own >= 0], own[own >= 0]
            yield self._rows(words, hits, kind)

    def _rows(self, words, hits: np.ndarray, kind: np.ndarray) -> np.ndarray:
        out = np.zeros((len(words.splits) - 1, 2 * len(_BITS) + 1))
        row = np.searchsorted(words.splits, hits, side="right") - 1
        for at, r, k in zip(hits.tolist(), row.tolist(), kind.tolist()):
            lo, hi = max(words.splits[r], at - WINDOW), min(words.splits[r + 1] - 1, at + WINDOW)
            before = words.data[words.starts[lo] : words.starts[at]].tobytes()
            out[r, 2 * k + _quoted(before)] += 1
            near = np.searchsorted(hits, hi, side="right") - np.searchsorted(hits, lo)
            out[r, -1] = max(out[r, -1], near)
        return np.log1p(out)


def _quoted(before: bytes) -> bool:
    """Whether the words before a match leave a quotation open or report speech."""
    return before.count(b'"') % 2 == 1 or before.rfind(_OPEN[:3]) > before.rfind(_CLOSE[:3]) or bool(_REPORTING.search(before))


class Model(NamedTuple):
    lexicon: Lexicon
    weights: np.ndarray  # the last is the constant

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(rows @ self.weights[:-1] + self.weights[-1], -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton's method; the constant comes last and is free."""
    x = np.column_stack((x, np.ones(len(x))))
    ridge = np.diag([penalty] * (x.shape[1] - 1) + [1e-6])
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (p - y) + ridge @ w)
    return w


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", fold: int = 0, folds: int = 5, sample: int = SAMPLE) -> Model:
    """Learn the lexicon and the weights from at most about ``sample`` labelled documents outside the held-out fold."""
    texts = staged(labelled_sample(docs, labels, label, fold, folds, sample).select("label", "text"), "toxicity-sample")
    lexicon = learn_lexicon(texts)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(lexicon)
        for batch in batches:
            row = 0
            for out in scanner.features(batch["text"]):
                yield pa.RecordBatch.from_arrays([batch["label"][row : row + len(out)], pa.array(list(out), pa.list_(pa.float64()))], ["label", "features"])
                row += len(out)

    rows = map_batches(texts, measure, "label int, features array<double>").toPandas()
    width = 2 * len(_BITS) + 1
    if rows["label"].nunique() < 2:
        p = min(max(float(rows["label"].mean()) if len(rows) else 0.0, 0.001), 0.999)
        return Model(lexicon, np.append(np.zeros(width), np.log(p / (1 - p))))
    return Model(lexicon, _logistic(np.stack(rows["features"]), rows["label"].to_numpy(float)))


def score_toxicity(docs: DataFrame, model: Model, fold: int = 0, folds: int = 5, threshold: float = 0.5) -> DataFrame:
    """Per document: whether it was ``held_out``, its ``score``, whether it is ``predicted`` toxic and its ``matches``.

    Null and empty texts have no matches and get the score of such texts.
    Other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(model.lexicon)
        for batch in batches:
            row = 0
            for out in scanner.features(batch["text"]):
                matches = np.expm1(out[:, :-1]).sum(axis=1).round().astype(np.int64)
                yield pa.RecordBatch.from_arrays([batch["doc_id"][row : row + len(out)], pa.array(model.probability(out)), pa.array(matches)], ["doc_id", "score", "matches"])
                row += len(out)

    kind = docs.schema["doc_id"].dataType.simpleString()
    scores = map_batches(docs.select("doc_id", "text"), score, f"doc_id {kind}, score double, matches long")
    return scores.select("doc_id", held_out(fold, folds).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "matches")
