"""Words of a corpus grouped with their misspellings, by pivotal grams.

Two words one edit apart share most of their bigrams.  A word's bigrams are
ordered from rare to common; its first three, the prefix, include two that do
not overlap, the pivots.  One edit spoils at most one of the pivots, so of two
such words, the one whose prefix ends earlier in the order has a pivot in the
other's prefix, at most one place off.

The edit then lies on one side of the pivot: the letters on the other side are
equal, and so is one half of those on its own side.  Words are listed by the
pivot with all that must be equal, and only words that meet there are compared.
Half of a very long word is rare enough by itself and needs no pivot.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.staging import map_batches, staged

WORD = re.compile("[a-zÀ-ÿ]+")
LONG = 64  # letters of a word from which on its halves stand for pivots
PREFIX = 3  # bigrams: one edit spoils two at most
_DISTINCT = 1 << 19  # words that a task counts before it passes the counts on


def count_words(docs: DataFrame, least_length: int = 1) -> DataFrame:
    """How often each ``word`` of ``least_length`` letters or more stands in the texts.

    Words are runs of Latin letters up to U+00FF, with only A-Z lowered.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([*found], pa.string()), pa.array([*found.values()], pa.int64())], ["word", "n"])

        found = Counter()
        for batch in batches:
            for text in batch["text"]:
                if text.is_valid:
                    # Lowering bytes changes A-Z alone.
                    found.update(WORD.findall(text.as_py().encode().lower().decode()))
                if len(found) > _DISTINCT:
                    yield counted()
                    found.clear()
        yield counted()

    counts = map_batches(docs.select("text"), count, "word string, n long")
    return counts.where(F.length("word") >= least_length).groupBy("word").agg(F.sum("n").alias("n"))


def _pivots(grams: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The two of ``grams``, pairs of order and place, that do not overlap and are rarest together."""
    best, before, waiting = None, None, []
    for gram in sorted(grams, key=lambda g: g[1]):
        waiting.append(gram)
        while waiting and waiting[0][1] <= gram[1] - 2:
            before = min(filter(None, (before, waiting.pop(0))))
        if before is not None and (best is None or before[0] + gram[0] < best[0][0] + best[1][0]):
            best = before, gram
    return list(best or grams)


def _equal_parts(word: str, place: int, other: int) -> Iterator[str]:
    """What a word of ``other`` letters, one edit away, has in common with ``word`` if the bigram at ``place`` is untouched."""
    longer, after = other - len(word), place + 2
    rest = len(word) - after
    if max(rest, rest + longer) > 0 <= min(rest, rest + longer):
        most = min(rest, rest + longer)
        yield f"{place}<{word[: after + most // 2]}"
        if most > 1:
            yield f"{place}<{word[:after]}.{word[len(word) - most + most // 2 :]}"
    if max(place, place + longer) > 0 <= min(place, place + longer):
        most = min(place, place + longer)
        yield f"{rest}>{word[place - most // 2 :]}"
        if most > 1:
            yield f"{rest}>{word[: most - most // 2]}.{word[place:]}"


def _halves(word: str, other: int) -> Iterator[str]:
    """The halves of ``word``, of which a word of ``other`` letters, one edit away, has one."""
    most = min(len(word), other)
    yield f"<{word[: most // 2]}"
    yield f">{word[len(word) - most + most // 2 :]}"


def _grams(words: DataFrame) -> DataFrame:
    """Each word under its pivots, and under all bigrams of its prefix, with what a word nearby has in common.

    ``key`` is a checksum of the common part, and ``last`` says where the
    prefix ends in the order of bigrams.
    """
    pairs = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))
    held = words.select(F.explode(F.array_distinct(pairs)).alias("gram")).groupBy("gram").count()
    # There are at most 90 letters, and so 8,100 bigrams, in any corpus.
    order = {gram: i for i, (gram, _) in enumerate(sorted(held.collect(), key=lambda r: (r[1], r[0])))}

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for word in batch["word"].to_pylist():
                grams = sorted((order[word[i : i + 2]], i) for i in range(len(word) - 1))
                last = grams[min(PREFIX, len(grams)) - 1][0]
                prefix = [g for g in grams if g[0] <= last]
                n = len(word)
                for pivot, chosen in ((True, _pivots(prefix)), (False, prefix)):
                    for other in (n - 1, n, n + 1):
                        lengths = (n, other) if pivot else (other, n)
                        parts = _halves(word, other) if min(lengths) >= LONG else (part for _, place in chosen for part in _equal_parts(word, place, other))
                        out += [(word, last, pivot, crc32(f"{lengths}{part}".encode())) for part in parts]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["word", "last", "pivot", "key"])

    return map_batches(words.select("word"), choose, "word string, last long, pivot boolean, key long")


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of ``words`` of five letters or more that differ by one inserted, deleted or replaced letter, both ways round."""
    grams = staged(_grams(words), "grams")
    pivots = grams.where("pivot").select("key", F.col("word").alias("a"), F.col("last").alias("a_last"))
    others = grams.where("not pivot").select("key", F.col("word").alias("b"), F.col("last").alias("b_last"))
    met = pivots.join(others, "key").where("a_last <= b_last and a <> b and levenshtein(a, b, 1) = 1")
    pairs = met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _roots(forms: DataFrame) -> DataFrame:
    """Each ``word`` with a ``form`` and the ``root`` that its forms lead to.

    Every round doubles the steps taken.
    """
    roots = staged(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = staged(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            return roots.drop("moved")


def group_variants(docs: DataFrame, least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """Every word of the texts with the more frequent word that it is probably a variant of.

    Words have ``least_length`` letters, at least 5, and stand ``least_count``
    times in all texts.  ``n_near`` counts the words one edit away; the most
    frequent of them, ties to the first in code-point order, is the ``form``
    if it is ``ratio`` times as frequent, ``ratio`` being at least 2.  ``root``
    is where the forms lead, the word itself if it has none.  Null texts have
    no words; repeated rows count.  Other columns are ignored.
    """
    if least_length < 5 or ratio < 2:
        raise ValueError("words need five letters, and forms twice the word's count")
    words = staged(count_words(docs, least_length).where(F.col("n") >= least_count), "words")
    near = near_words(words).join(words.select(F.col("word").alias("b"), F.col("n").alias("b_n")), "b")
    first = F.min(F.struct((-F.col("b_n")).alias("less"), F.col("b").alias("word"))).alias("first")
    best = near.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), first)
    found = words.join(best, "word", "left")
    is_form = -F.col("first.less") >= ratio * F.col("n")
    found = staged(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("first.word")).alias("form"), F.when(is_form, -F.col("first.less")).alias("form_n")), "forms")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
