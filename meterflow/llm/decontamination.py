"""Finding benchmark passages in documents through a positional inverted index.

1. Count the benchmark's terms over all documents.
2. Every window of benchmark words has its rarest terms, which are put into
   pairs.  A window with few changed words still holds one whole pair.
3. Within a document, the position lists of rare terms are intersected, each
   shifted by the terms' distance in the window.  What is left is posted: a
   pair of terms, the document, and where the pair stands in it.
4. A posting's position less the pair's place in the window tells where the
   window would begin in the document.  Everything else is ruled out.
5. These places are read against the document: whole windows are hits, and
   nearly whole ones are reported apart.

Documents are read four times, but only narrow rows are shuffled.  Windows that
many benchmark items share are searched for once, so what is kept of a document
grows with its length and not with the number of items.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.staging import map_batches, staged
from meterflow.llm.words import NON_ALNUM, mix, words_of
from meterflow.operators.joins import join_dimension

WORD_LIMIT = 500_000  # benchmark words handled at a time, about 30 MB in each task
PLACE_LIMIT = 1_000_000  # places to read, of about 32 bytes, that are sent to all tasks; beyond, they are joined by a shuffle
_READ = 1 << 16  # places read against documents at a time


class TermSet:
    """Looks hashes up among a bounded number of terms."""

    def __init__(self, terms: np.ndarray):
        self.terms = np.unique(terms)
        size = 1 << max(16, (8 * len(self.terms)).bit_length())
        self.mask = np.uint64(size - 1)
        self.low = np.zeros(size, bool)
        self.low[self.terms & self.mask] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are terms, and the place of each in ``terms``."""
        if not len(self.terms):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.flatnonzero(self.low[hashes & self.mask])
        place = np.minimum(np.searchsorted(self.terms, hashes[at]), len(self.terms) - 1)
        found = self.terms[place] == hashes[at]
        return at[found], place[found]


class Windows:
    """All windows of ``width`` words in some items, and each shorter item whole.

    ``ids`` are hashes of the windows' words, so equal windows have equal ids.
    """

    def __init__(self, words: np.ndarray, splits: np.ndarray, width: int):
        n = np.diff(splits)
        count = np.where(n > 0, np.maximum(n - width + 1, 1), 0)
        self.item = np.repeat(np.arange(len(n)), count)
        self.starts = splits[self.item] + np.arange(len(self.item)) - (np.cumsum(count) - count)[self.item]
        self.sizes = np.minimum(n, width)[self.item]
        self.words = np.append(words, np.zeros(width, np.uint64))
        self.width = width
        self.ids = self.sizes.astype(np.uint64)
        for k in range(width):
            self.ids = np.where(k < self.sizes, mix(self.ids * np.uint64(3) + self.words[self.starts + k]), self.ids)

    def distinct(self) -> Windows:
        """One of each group of equal windows, in the order of their ids."""
        out = copy(self)
        out.ids, first = np.unique(self.ids, return_index=True)
        out.item, out.starts, out.sizes = self.item[first], self.starts[first], self.sizes[first]
        return out


def _flat(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The values of a column of lists one after the other, and where each list begins and ends."""
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return column.flatten(), np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def _item_windows(column: pa.Array, width: int) -> Windows:
    words, splits = _flat(column)
    return Windows(words.to_numpy(zero_copy_only=False).view(np.uint64), splits, width)


def _items(benchmark: DataFrame) -> DataFrame:
    """A row per item with words: its id and word hashes."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in words_of(batch["text"], NON_ALNUM):
                rows = [found.hashes[a:b].view(np.int64) for a, b in zip(found.splits[:-1], found.splits[1:])]
                yield pa.RecordBatch.from_arrays([batch["item_id"][found.row : found.row + len(rows)], pa.array(rows, pa.list_(pa.int64()))], ["item_id", "words"])

    kind = benchmark.schema["item_id"].dataType.simpleString()
    items = map_batches(benchmark.select("item_id", "text"), words, f"item_id {kind}, words array<long>")
    return items.where(F.size("words") > 0).distinct()


def _owners(items: DataFrame, width: int) -> DataFrame:
    """Which items hold each window."""

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows = _item_windows(batch["words"], width)
            yield pa.RecordBatch.from_arrays([pa.array(windows.ids.view(np.int64)), batch["item_id"].take(pa.array(windows.item))], ["window", "item_id"])

    return map_batches(items, own, f"window long, item_id {items.schema['item_id'].dataType.simpleString()}").distinct()


def _count_terms(docs: DataFrame, terms: TermSet) -> np.ndarray:
    """How often each term occurs in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(terms.terms), np.int64)
        for batch in batches:
            for words in words_of(batch["text"], NON_ALNUM):
                counts += np.bincount(terms.find(words.hashes)[1], minlength=len(counts))
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["place", "n"])

    rows = map_batches(docs.select("text"), count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(len(terms.terms), np.int64)
    out[rows["place"]] = rows["n"]
    return out


def _pair(first: np.ndarray, second: np.ndarray, apart: np.ndarray | int) -> np.ndarray:
    """A hash of two terms and their distance in words."""
    return first * np.uint64(0x9E3779B97F4A7C15) + second + np.asarray(apart).astype(np.uint64)


def _rare_pairs(windows: Windows, terms: TermSet, counts: np.ndarray, changes: int) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    """The terms in pairs, the pairs' hashes, and a table of ``pair``, ``window`` and the pair's place ``at`` in it.

    A full window has ``changes + 1`` pairs without a common word, so one of
    them is whole after that many changes.  The rarest term goes with the least
    rare of those chosen, which makes all pairs about equally rare.
    """
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    held, tables = [np.zeros(0, np.uint64)], [(np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for lo in range(0, len(windows.ids), _READ):
        starts, sizes, ids = (a[lo : lo + _READ] for a in (windows.starts, windows.sizes, windows.ids))
        words = windows.words[starts[:, None] + np.arange(windows.width)]
        order = rank[np.minimum(np.searchsorted(terms.terms, words), len(counts) - 1)]
        order[np.arange(windows.width) >= sizes[:, None]] = len(counts)
        rarest = np.argsort(order, axis=1, kind="stable")
        for k in range(changes + 1):
            some = np.flatnonzero((sizes == windows.width) | (k == 0))
            last = np.where(sizes == windows.width, 2 * changes + 1 - k, np.minimum(sizes, 2) - 1)[some]
            ends = np.sort(np.stack((rarest[some, k], rarest[some, last])), axis=0)
            first, second = words[some, ends[0]], words[some, ends[1]]
            held += [first, second]
            tables.append((_pair(first, second, ends[1] - ends[0]), ids[some], ends[0]))
    pair, window, at = (np.concatenate(c) for c in zip(*tables))
    return np.concatenate(held), pair, pa.table({"pair": pair.view(np.int64), "window": window.view(np.int64), "at": at})


def index_pairs(docs: DataFrame, terms: TermSet, pairs: TermSet, width: int) -> DataFrame:
    """Postings: for each place where a document (``doc``, its number) holds one of the pairs, the pair and its first word's position."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc = batch["doc"].to_numpy(zero_copy_only=False)
            for words in words_of(batch["text"], NON_ALNUM):
                at, _ = terms.find(words.hashes)
                row = np.searchsorted(words.splits, at, side="right") - 1
                end = words.splits[row + 1]
                rare = np.zeros(len(words.hashes) + width, bool)
                rare[at] = True
                for apart in range(width):
                    both = np.flatnonzero(rare[at + apart] & (at + apart < end))
                    found, _ = pairs.find(keys := _pair(words.hashes[at[both]], words.hashes[at[both] + apart], apart))
                    own = both[found]
                    yield pa.RecordBatch.from_arrays([pa.array(keys[found].view(np.int64)), pa.array(doc[words.row + row[own]]), pa.array(at[own] - words.splits[row[own]])], ["pair", "doc", "position"])

    return map_batches(docs.select("doc", "text"), post, "pair long, doc long, position long")


def _lists(values: pa.Array, row: np.ndarray, rows: int) -> pa.Array:
    """Values with ascending row numbers as one list for each row."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(rows + 1)), pa.int32()), values)


def _read_places(docs: DataFrame, places: DataFrame, windows: Windows, close: int) -> DataFrame:
    """Of each document with ``places``: the ``spans`` of words in whole windows, and the windows found, whole or ``near``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = np.arange(windows.width)
        for batch in batches:
            for words in words_of(batch["text"], NON_ALNUM):
                rows = len(words.splits) - 1
                listed, bounds = _flat(batch["places"][words.row : words.row + rows])
                row = np.repeat(np.arange(rows), np.diff(bounds))
                window = np.searchsorted(windows.ids, listed.field("window").to_numpy(zero_copy_only=False).view(np.uint64))
                begin = words.splits[row] + listed.field("begin").to_numpy(zero_copy_only=False)
                fits = (begin >= words.splits[row]) & (begin + windows.sizes[window] <= words.splits[row + 1])
                row, window, begin = row[fits], window[fits], begin[fits]
                text = np.append(words.hashes, np.zeros(windows.width, np.uint64))
                met = np.zeros(len(row), np.int64)
                for lo in range(0, len(row), _READ):
                    some = slice(lo, lo + _READ)
                    same = text[begin[some, None] + step] == windows.words[windows.starts[window[some]][:, None] + step]
                    met[some] = (same & (step < windows.sizes[window[some]][:, None])).sum(axis=1)
                whole = met == windows.sizes[window]
                # One more window opens at each begin and one fewer is open at each end.
                change = np.bincount(begin[whole], minlength=len(text) + 1) - np.bincount(begin[whole] + windows.sizes[window[whole]], minlength=len(text) + 1)
                hit = np.concatenate(([False], np.cumsum(change)[: len(words.hashes)] > 0, [False]))
                cut = np.zeros(len(hit), bool)
                cut[words.splits[1:-1]] = True  # a span ends with its text
                opens = np.flatnonzero(hit[1:-1] & (~hit[:-2] | cut[: len(words.hashes)]))
                closes = np.flatnonzero(hit[1:-1] & (~hit[2:] | cut[1 : len(words.hashes) + 1])) + 1
                owner = np.searchsorted(words.splits, opens, side="right") - 1
                spans = pa.StructArray.from_arrays([pa.array(opens - words.splits[owner]), pa.array(closes - words.splits[owner])], ["begin", "end"])
                kept = whole | ((windows.sizes[window] == windows.width) & (met >= close))
                found = np.unique(np.stack((row[kept], window[kept], ~whole[kept])), axis=1)
                seen = pa.StructArray.from_arrays([pa.array(windows.ids[found[1]].view(np.int64)), pa.array(found[2].astype(bool))], ["window", "near"])
                yield pa.RecordBatch.from_arrays([batch["doc"][words.row : words.row + rows], _lists(spans, owner, rows), _lists(seen, found[0], rows)], ["doc", "spans", "found"])

    small = (places.agg(F.sum(F.size("places"))).first()[0] or 0) <= PLACE_LIMIT
    joined = docs.select("doc", "text").join(F.broadcast(places) if small else places, "doc")
    return map_batches(joined, read, "doc long, spans array<struct<begin:long,end:long>>, found array<struct<window:long,near:boolean>>").where(F.size("found") > 0)


def _search(docs: DataFrame, items: DataFrame, width: int, close: int) -> DataFrame:
    """What :func:`_read_places` finds of a bounded number of items."""
    words, splits = _flat(items.select("words").toArrow()["words"].combine_chunks())
    words = words.to_numpy(zero_copy_only=False).view(np.uint64)
    windows, terms = Windows(words, splits, width).distinct(), TermSet(words)
    held, pairs, table = _rare_pairs(windows, terms, _count_terms(docs, terms), width - close)
    postings = index_pairs(docs, TermSet(held), TermSet(pairs), width)
    places = (join_dimension(postings, docs.sparkSession.createDataFrame(table), "pair")
              .groupBy("doc").agg(F.collect_set(F.struct("window", (F.col("position") - F.col("at")).alias("begin"))).alias("places")))
    return _read_places(docs, staged(places, "places"), windows, close)


def _union_size(spans: str) -> Column:
    """The number of words in any of the spans of a column."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(F.array_sort(spans), start, lambda s, x: F.struct(
        (s["n"] + F.greatest(x["end"] - F.greatest(x["begin"], s["end"]), F.lit(0).cast("long"))).alias("n"), F.greatest(s["end"], x["end"]).alias("end")))["n"]


def find_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10, close: int = 8) -> DataFrame:
    """Per document: ``n_words``, ``n_hit``, and the ``items`` and ``close_items`` found in it.

    A window is ``width`` consecutive words of an item, or a shorter item
    whole.  Words inside any occurrence of a window are hit.  ``close_items``
    have no window in the document but one of ``width`` words with at least
    ``close`` of them in place, whichever they are.  Null and empty texts have
    no words and no hits; items without words are never found.  Repeated rows
    each get the same result.  Other columns are ignored.
    """
    if not width / 2 + 1 <= close <= width:
        raise ValueError(f"close must be between {width / 2 + 1:g} and {width}, not {close}")
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("doc"), "doc_id", "text")
    items = staged(_items(benchmark), "items")
    blocks = (items.agg(F.sum(F.size("words"))).first()[0] or 0) // WORD_LIMIT + 1
    found = None
    for block in range(blocks):
        own = _search(keyed, items.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block), width, close)
        found = own if found is None else found.unionByName(own)
    found = staged(found, "passages")
    hits = found.groupBy("doc").agg(F.flatten(F.collect_list("spans")).alias("spans")).select("doc", _union_size("spans").alias("n_hit"))
    owned = join_dimension(found.select("doc", F.inline("found")), staged(_owners(items, width), "owners"), "window")
    whole, every = F.collect_set(F.when(~F.col("near"), F.col("item_id"))), F.collect_set("item_id")
    named = owned.groupBy("doc").agg(F.array_sort(whole).alias("items"), F.array_sort(F.array_except(every, whole)).alias("close_items"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch["text"], NON_ALNUM):
                n = np.diff(words.splits)
                some = slice(words.row, words.row + len(n))
                yield pa.RecordBatch.from_arrays([batch["doc"][some], batch["doc_id"][some], pa.array(n, pa.int64())], ["doc", "doc_id", "n_words"])

    sizes = map_batches(keyed, count, f"doc long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long")
    none = F.array().cast(named.schema["items"].dataType)
    return join_dimension(sizes, staged(hits.join(named, "doc"), "found"), "doc", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("items", none).alias("items"), F.coalesce("close_items", none).alias("close_items"))
