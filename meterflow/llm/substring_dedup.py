"""Passages that stand in more than one place of a corpus, found with full-text indexes.

1. Every window of ``width`` words holds a gram that comes first in a fixed
   random order.  Neighbouring windows with the same first gram make a stretch;
   equal windows share the gram, wherever they stand.
2. A stretch whose gram stands nowhere else is unique.  One that is repeated
   word for word is repeated in whole.
3. What is left are different stretches that share a gram: the edges of
   repeated passages.  They are dealt to shards by the gram, a shard builds an
   FM-index of its stretches, and the words of each are matched backwards
   against it.  Windows matched in full a second time are repeated.

A gram that very many different stretches share, say of a common phrase, would
make one shard too large.  Windows of such stretches are counted one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.fm_index import FmIndex
from meterflow.llm.staging import map_batches, staged
from meterflow.llm.words import BLANKS, mix, words_of

CROWD = 5000  # different stretches of one gram that a shard takes
SHARD_WORDS = 1 << 19  # words of one index, but for a gram that has more
_BLOCK = 1 << 20  # words that are cut into stretches at a time
_PLACE = (1 << 31) - 1


def _sequences(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each place on."""
    out, done, power, size = None, 0, words, 1
    while True:
        if length & size:
            part = power[done:]
            out = part if out is None else mix(out[: len(part)] * np.uint64(3) + part)
            done += size
        if done == length:
            return out[: len(words) - length + 1]
        power, size = mix(power[:-size] * np.uint64(5) + power[size:]), 2 * size


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of the ``width`` values from each place on."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[: len(values) - width + size], values[width - size :])


def _gram(width: int) -> int:
    """Words of a gram: short enough for long stretches, which have at most 63 windows."""
    return max(1, width * 2 // 7, width - 62)


def _stretches(words: np.ndarray, splits: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Gram, hash, first word and number of windows of every stretch; rows begin at ``splits``."""
    for at in range(0, len(words) - width + 1, _BLOCK):
        own = words[at : at + _BLOCK + width - 1]
        grams = _sequences(own, _gram(width))
        order = (grams & np.uint64(~_PLACE & (1 << 64) - 1)) | np.arange(len(grams), dtype=np.uint64)
        first = (_least(order, width - _gram(width) + 1) & np.uint64(_PLACE)).astype(np.int64)
        places = np.arange(at, at + len(first))
        inside = np.searchsorted(splits, places, side="right") == np.searchsorted(splits, places + width - 1, side="right")
        change = np.concatenate(([True], (first[1:] != first[:-1]) | (inside[1:] != inside[:-1]), [True]))
        begin, end = np.flatnonzero(change[:-1]), np.flatnonzero(change[1:])
        begin, end = begin[inside[begin]], end[inside[begin]]
        whole = _sequences(own, width)
        count = end - begin + 1
        yield grams[first[begin]], mix(whole[begin] ^ mix(whole[end] + count.astype(np.uint64))), begin + at, count


def _identity() -> list[Column]:
    """A row's ``id`` and, for rows that share it, a ``tag`` of its text."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("id"), F.hash("text").alias("tag")]


def _post(docs: DataFrame, width: int) -> DataFrame:
    """The stretches of all documents."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch["text"], BLANKS, lowered=False):
                for gram, stretch, begin, count in _stretches(words.hashes, words.splits, width):
                    row = np.searchsorted(words.splits, begin, side="right") - 1
                    ids, tags = (batch[c].take(pa.array(row + words.row)) for c in ("id", "tag"))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(gram.view(np.int64)), pa.array(stretch.view(np.int64)), ids, tags, pa.array((begin - words.splits[row]).astype(np.int32)), pa.array(count.astype(np.int8))],
                        ["gram", "stretch", "id", "tag", "start", "windows"])

    return map_batches(docs.select(*_identity(), "text"), post, "gram long, stretch long, id long, tag int, start int, windows byte")


def _words_of_stretches(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """The ``wanted`` stretches with the hashes of their words."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["wanted"].to_pylist()
            for words in words_of(batch["text"], BLANKS, lowered=False):
                keys, values = [], []
                for row, begin in enumerate(words.splits[:-1].tolist(), words.row):
                    for x in lists[row]:
                        at = begin + x["start"]
                        keys.append((x["gram"], x["stretch"], x["crowded"]))
                        values.append(words.hashes[at : at + x["windows"] + width - 1].tobytes())
                gram, stretch, crowded = zip(*keys) if keys else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(gram, pa.int64()), pa.array(stretch, pa.int64()), pa.array(crowded, pa.bool_()), pa.array(values, pa.binary())],
                                                 ["gram", "stretch", "crowded", "words"])

    lists = wanted.groupBy("id", "tag").agg(F.collect_list(F.struct("gram", "stretch", "crowded", "start", "windows")).alias("wanted"))
    texts = docs.select(*_identity(), "text").join(lists.hint("shuffle_hash"), ["id", "tag"])
    # Rows that repeat a document give its stretches again.
    return map_batches(texts, cut, "gram long, stretch long, crowded boolean, words binary").dropDuplicates(["gram", "stretch"])


def _masks(rows: list[tuple[int, int]], passages: list[np.ndarray], width: int) -> pa.RecordBatch:
    """The windows of a shard's passages, as bits, that its index holds twice."""
    lengths = np.array([len(p) for p in passages])
    _, number = np.unique(np.concatenate(passages), return_inverse=True)
    text = np.zeros(lengths.sum() + len(lengths), np.int64)
    begin = np.concatenate(([0], np.cumsum(lengths + 1)))[:-1]
    text[np.delete(np.arange(len(text)), begin + lengths)] = number + 1
    windows = lengths - width + 1
    owner = np.repeat(np.arange(len(lengths)), windows)
    offset = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    index = FmIndex(text, width)
    found = index.matching_statistics(text, begin[owner] + offset + width - 1, width) == width
    masks = np.zeros(len(lengths), np.int64)
    np.bitwise_or.at(masks, owner[found], np.int64(1) << offset[found])
    some = np.flatnonzero(masks)
    return pa.RecordBatch.from_arrays([pa.array([rows[i][0] for i in some], pa.int64()), pa.array([rows[i][1] for i in some], pa.int64()), pa.array(masks[some])], ["gram", "stretch", "mask"])


def _search_shards(stretches: DataFrame, width: int) -> DataFrame:
    """Deal stretches to shards by their gram and match each against its shard's index."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, passages, size = [], [], 0
        for batch in batches:
            for gram, stretch, words in zip(*(batch[c].to_pylist() for c in ("gram", "stretch", "words"))):
                if size > SHARD_WORDS and gram != rows[-1][0]:
                    yield _masks(rows, passages, width)
                    rows, passages, size = [], [], 0
                rows.append((gram, stretch))
                passages.append(np.frombuffer(words, np.uint64))
                size += len(passages[-1])
        if rows:
            yield _masks(rows, passages, width)

    return map_batches(stretches.repartition("gram").sortWithinPartitions("gram"), search, "gram long, stretch long, mask long")


def _count_windows(stretches: DataFrame, width: int) -> DataFrame:
    """The windows of ``stretches``, as bits, that stand in two places or more."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for gram, stretch, words in zip(*(batch[c].to_pylist() for c in ("gram", "stretch", "words"))):
                each = _sequences(np.frombuffer(words, np.uint64), width)
                n = len(each)
                yield pa.RecordBatch.from_arrays([pa.array(each.view(np.int64)), pa.array([gram] * n, pa.int64()), pa.array([stretch] * n, pa.int64()), pa.array(np.int64(1) << np.arange(n))],
                                                 ["window", "gram", "stretch", "mask"])

    each = staged(map_batches(stretches, windows, "window long, gram long, stretch long, mask long"), "crowded-windows")
    repeated = each.groupBy("window").count().where("count > 1").select("window")
    return each.join(repeated, "window").groupBy("gram", "stretch").agg(F.bit_or("mask").alias("mask"))


def repeated_windows(docs: DataFrame, width: int) -> DataFrame:
    """Per document, by ``id`` and ``tag``, its stretches with repeated windows: ``start`` and ``mask``."""
    posts = staged(_post(docs, width), "stretches")
    kinds = posts.groupBy("gram", "stretch").agg(F.count("*").alias("times"), *[F.first(c).alias(c) for c in ("id", "tag", "start", "windows")])
    kinds = staged(kinds, "stretch-kinds")
    grams = kinds.groupBy("gram").agg(F.count("*").alias("kinds"), F.sum("times").alias("all")).where(F.col("all") > 1)
    shared = staged(kinds.join(grams, "gram").withColumn("crowded", F.col("kinds") > CROWD), "shared-stretches")
    wanted = staged(_words_of_stretches(docs, shared.where("kinds > 1"), width), "edges")
    found = _search_shards(wanted.where("not crowded"), width).unionByName(_count_windows(wanted.where("crowded"), width))
    whole = shared.where("times > 1").select("gram", "stretch", F.lit(-1).cast("long").alias("mask"))
    masks = staged(whole.unionByName(found.join(whole, ["gram", "stretch"], "left_anti")), "repeated-stretches")
    return (posts.join(masks, ["gram", "stretch"])
            .groupBy("id", "tag").agg(F.collect_list(F.struct("start", "windows", "mask")).alias("pieces")))


def _spans(pieces: list[dict], n_words: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of the runs of words that repeated windows cover."""
    starts = np.concatenate([p["start"] + np.flatnonzero(p["mask"] >> np.arange(p["windows"]) & 1) for p in pieces])
    depth = np.bincount(starts, minlength=n_words + 1) - np.bincount(starts + width, minlength=n_words + 1)
    covered = np.concatenate(([False], np.cumsum(depth) > 0))
    return np.flatnonzero(covered[1:] & ~covered[:-1]), np.flatnonzero(~covered[1:] & covered[:-1])


def remove_repeats(docs: DataFrame, width: int = 50) -> DataFrame:
    """Per document, the ``spans`` of words that repeat, and the ``kept_text`` without them.

    A word repeats if it lies in ``width`` consecutive words of one document
    that also start anywhere else, in the same document or another; all copies
    go.  Words are runs of anything but ASCII white space, compared as they
    are.  ``n_words`` counts them all, and one space joins the words kept.  A
    null text is an empty one.  Each row is a document of its own, also one
    that repeats another or has no id.  Other columns are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, text, pieces in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "pieces"))):
                words = (text or "").encode().split()
                n, spans = len(words), []
                if pieces:
                    spans = [{"begin": int(a), "end": int(b)} for a, b in zip(*_spans(pieces, n, width))]
                    for span in reversed(spans):
                        del words[span["begin"] : span["end"]]
                out.append((doc, n, spans, b" ".join(words).decode()))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], ["doc_id", "n_words", "spans", "kept_text"])

    kinds = [pa.int64(), pa.int64(), pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())])), pa.string()]
    pieces = staged(repeated_windows(docs, width), "repeated-windows")
    texts = docs.select(F.col("doc_id").cast("long"), "text", *_identity()).join(pieces.hint("shuffle_hash"), ["id", "tag"], "left")
    return map_batches(texts.select("doc_id", "text", "pieces"), cut, "doc_id long, n_words long, spans array<struct<begin: int, end: int>>, kept_text string")
