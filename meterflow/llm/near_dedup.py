"""Near-duplicate documents by an inverted join on MinHash signatures.

1. A text becomes the set of its distinct shingles; texts with equal sets form
   a class, and from there on a class counts as one text.
2. A class's signature has ``COORDINATES`` minimum hashes.  Texts that are
   similar enough agree in at least ``MATCHES`` of them.  Whatever the order of
   the coordinate-value pairs, two such texts then share one of the first
   ``COORDINATES - MATCHES + 1`` pairs of each, so only that prefix is posted.
   Pairs that very many texts hold come last in the order and are mostly
   skipped.
3. The texts posted under one pair form a list.  Counting the coordinates in
   which its texts agree leaves the parts of the list that hold together by
   ``MATCHES`` or more; equal parts are met once from there on.
4. In a part, an inverted index of the full shingle sets counts what the texts
   share, and links those at or above the wanted similarity.
5. The links' connected components, with the classes, give the groups.

A long list is met in chunks first, each with the list's most central text, as
the many versions of one original may be similar to it alone.  That joins most
of what is similar.  Where a long list still holds more than one group, its
texts are often pages of one template: much alike, but not similar enough.  Two
of them that are must also share shingles that few others have, so they meet
under their rarest ones.  Only texts made up almost entirely of shingles that
many others have can do without; where a list holds such texts, those apart from
its largest group meet the rest of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.components import component_labels
from meterflow.llm.staging import map_batches, staged
from meterflow.llm.words import BLANKS, mix, words_of
from meterflow.operators.joins import join_dimension

COORDINATES = 64
MATCHES = 36  # at a similarity of 0.8, fewer agree for about one pair of texts in 400,000
PREFIX = COORDINATES - MATCHES + 1
CHUNK = 512  # texts of a list that meet in one place
COUNTED = 10_000  # texts whose shingles are counted together before rare ones are left out
COMMON = 2000  # a coordinate-value pair is common if one text in so many holds it
_BYTES = 6  # of a shingle's hash, when full sets are compared

_MULTIPLIERS = (mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (mix(np.arange(101, COORDINATES + 101, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Piece by piece, the texts' distinct shingles as sorted hashes, and where each text's begin.

    A text with fewer than ``width`` words has one shingle, the whole; a text
    without words has none.
    """
    for words in words_of(column, BLANKS):
        h, n = words.hashes, np.diff(words.splits)
        joined = h.copy()
        for k in range(1, width):
            joined[:-k] = mix(joined[:-k] * np.uint64(3)) + h[k:]
        joined = mix(joined)
        sets = []
        for at, count in zip(words.splits[:-1].tolist(), n.tolist()):
            if count >= width:
                own = np.sort(joined[at : at + count - width + 1])
                sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
            elif count:
                whole = np.uint64(count)
                for x in h[at : at + count]:
                    whole = mix(np.array([whole ^ x]))[0]
                sets.append(np.array([whole]))
            else:
                sets.append(h[:0])
        splits = np.concatenate(([0], np.cumsum([len(s) for s in sets])))
        yield np.concatenate(sets) if sets else h[:0], splits


def _signatures(hashes: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """A row of minimum hashes for each text that has shingles."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    begin = splits[:-1][np.diff(splits) > 0]
    out = np.empty((len(begin), COORDINATES), np.uint32)
    for k in range(COORDINATES if len(begin) else 0):
        out[:, k] = np.minimum.reduceat((short ^ _SHIFTS[k]) * _MULTIPLIERS[k], begin)
    return out


def _binary(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as binary values."""
    rows = np.ascontiguousarray(rows)
    width = rows.shape[1] * rows.itemsize
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(rows), [None, pa.py_buffer(rows)]).cast(pa.binary())


def fingerprints(docs: DataFrame, width: int = 2) -> DataFrame:
    """Per document, the size of its shingle set, a 128-bit hash of the set, its signature and the signature's low bytes."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for hashes, splits in shingle_sets(batch["text"], width):
                n = np.diff(splits)
                full = np.flatnonzero(n)
                key = np.zeros((len(n), 2), np.uint64)
                signature = np.zeros((len(n), COORDINATES), np.uint32)
                if len(full):
                    key[full, 0] = np.add.reduceat(mix(hashes), splits[full])
                    key[full, 1] = np.add.reduceat(mix(hashes + np.uint64(1)), splits[full])
                    signature[full] = _signatures(hashes, splits)
                low = signature.astype(np.uint8)
                yield pa.RecordBatch.from_arrays([batch["doc_id"][row : row + len(n)], pa.array(n, pa.int64()), _binary(key), _binary(signature), _binary(low)],
                                                 ["doc_id", "n_shingles", "set_hash", "signature", "digest"])
                row += len(n)

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), prints, "doc_id long, n_shingles long, set_hash binary, signature binary, digest binary")


def _pairs(batch: pa.RecordBatch) -> np.ndarray:
    """The signatures of a batch as coordinate-value pairs, one row per text."""
    signatures = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint32).reshape(-1, COORDINATES)
    return signatures.astype(np.int64) | (np.arange(COORDINATES, dtype=np.int64) << 32)


def _common_pairs(classes: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that over one in ``COMMON`` texts hold, ascending, with their counts.

    There are at most ``COMMON * COORDINATES`` of them, whatever the number of
    texts.  A partition passes on only what is as common in it.
    """

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, texts = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
        for batch in batches:
            texts += batch.num_rows
            new, n = np.unique(_pairs(batch), return_counts=True)
            keep = n >= max(4, batch.num_rows // COMMON)
            pairs, where = np.unique(np.concatenate((pairs, new[keep])), return_inverse=True)
            counts = np.bincount(where, np.concatenate((counts, n[keep])), len(pairs)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "texts"])

    least = classes.count() // COMMON + 1
    counts = map_batches(classes.select("signature"), common, "pair long, texts long").groupBy("pair").agg(F.sum("texts").alias("texts"))
    rows = counts.where(F.col("texts") >= least).toPandas().sort_values("pair")
    return rows["pair"].to_numpy(np.int64), rows["texts"].to_numpy(np.int64)


def _posts(classes: DataFrame) -> DataFrame:
    """Each class under the first ``PREFIX`` pairs of its signature, rare pairs first."""
    common, texts = _common_pairs(classes)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            pairs = _pairs(batch)
            held = np.zeros(pairs.shape, np.int64)
            if len(common):
                at = np.minimum(np.searchsorted(common, pairs), len(common) - 1)
                held = np.where(common[at] == pairs, texts[at], 0)
            first = np.argsort(held, axis=1, kind="stable")[:, :PREFIX]
            ids = np.repeat(batch["doc_id"].to_numpy(zero_copy_only=False), PREFIX)
            yield pa.RecordBatch.from_arrays([pa.array(np.take_along_axis(pairs, first, 1).ravel()), pa.array(ids, pa.int64())], ["pair", "doc_id"])

    return map_batches(classes, post, "pair long, doc_id long")


def _numbered(members: DataFrame) -> DataFrame:
    """Distinct lists of texts, each with a number of its own."""
    return members.distinct().select(F.xxhash64("members").alias("list"), "members")


def _long_lists(posts: DataFrame) -> DataFrame:
    """The posts under pairs with over ``CHUNK`` texts, with the ``count`` of these."""
    long = staged(posts.groupBy("pair").count().where(F.col("count") > CHUNK), "long-pairs")
    return staged(join_dimension(posts, long, "pair"), "long-lists")


def _central(long: DataFrame) -> DataFrame:
    """For each chunk of a long list, the list's text that shares most with others."""
    shared = long.groupBy("doc_id").agg(F.sum("count").alias("shared"))
    central = long.join(shared, "doc_id").groupBy("pair").agg(F.max(F.struct("shared", "doc_id"))["doc_id"].alias("doc_id"), F.max("count").alias("count"))
    return central.select("pair", F.explode(F.sequence(F.lit(0), F.ceil(F.col("count") / CHUNK) - 1)).alias("chunk"), "doc_id")


def _lists(posts: DataFrame, long: DataFrame) -> DataFrame:
    """The distinct lists of at most about ``CHUNK`` texts that are posted under one pair."""
    shared = posts.groupBy("pair").count().where("count > 1")
    chunk = F.pmod(F.xxhash64("pair", "doc_id"), F.ceil(F.col("count") / CHUNK))
    rows = posts.join(shared, "pair").select("pair", chunk.alias("chunk"), "doc_id").unionByName(_central(long))
    return _numbered(rows.groupBy("pair", "chunk").agg(F.sort_array(F.collect_set("doc_id")).alias("members")).where(F.size("members") > 1).select("members"))


def _open_posts(long: DataFrame, groups: DataFrame) -> DataFrame:
    """The posts of long lists that hold more than one group, with each text's ``component`` and the ``largest`` one of the list."""
    lists = long.groupBy("doc_id").agg(F.collect_list(F.struct("pair", "count")).alias("lists"))
    texts = lists.join(groups, "doc_id", "left").select("doc_id", F.coalesce("component", "doc_id").alias("component"), F.explode("lists").alias("list"))
    texts = texts.select("doc_id", "component", "list.*")
    sizes = texts.groupBy("pair", "component").agg(F.count("*").alias("size"))
    open_ = (sizes.groupBy("pair").agg(F.max(F.struct("size", "component"))["component"].alias("largest"), (F.sum("size") - F.max("size")).alias("apart"))
             .where("apart > 0"))
    return texts.join(open_, "pair")


def _text_sets(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Text and ``component`` of the documents in ``texts``."""
    return join_dimension(docs.select(F.col("doc_id").cast("long"), "text"), texts, "doc_id")


def _common_shingles(texts: DataFrame, n_texts: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that over ``CHUNK`` texts hold, and over one in ``COMMON``, ascending, with their counts.

    There are at most ``COMMON`` times as many as a text has on average.  Each
    ``COUNTED`` texts pass on only what is about as common in them, so that
    counts may be somewhat low.
    """
    least = max(CHUNK, n_texts // COMMON)

    def counted(sets: list[np.ndarray], rows: int) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]), return_counts=True)
        keep = 2 * n * n_texts >= rows * least
        return pa.RecordBatch.from_arrays([pa.array(found[keep].view(np.int64)), pa.array(n[keep])], ["shingle", "texts"])

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, rows = [], 0
        for batch in batches:
            sets += [hashes for hashes, _ in shingle_sets(batch["text"], width)]
            rows += batch.num_rows
            if rows >= COUNTED:
                yield counted(sets, rows)
                sets, rows = [], 0
        yield counted(sets, rows)

    counts = map_batches(texts.select("text"), common, "shingle long, texts long").groupBy("shingle").agg(F.sum("texts").alias("texts"))
    rows = counts.where(F.col("texts") > least).toPandas()
    shingles = rows["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], rows["texts"].to_numpy(np.int64)[order]


def _rare_posts(docs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The texts under the rarest of their shingles, but for common ones.

    Two similar texts share one of the first shingles of each in any order,
    as many as may be missing from the other and one more.  A row without
    ``shingle`` tells how much of the text is common: ``some``, if the shared
    part of a link may be, or ``most``, of which each link between such texts
    must have one.
    """
    known = _text_sets(docs, texts)
    common, held = _common_shingles(known, texts.count(), width)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for hashes, splits in shingle_sets(batch["text"], width):
                at = np.minimum(np.searchsorted(common, hashes), max(0, len(common) - 1))
                many = np.where(common[at] == hashes, held[at], 0) if len(common) else np.zeros(len(hashes), np.int64)
                shingles, rows, kinds = [], [], []
                for i, (a, b) in enumerate(zip(splits[:-1].tolist(), splits[1:].tolist()), row):
                    n, n_common = b - a, int(np.count_nonzero(many[a:b]))
                    first = np.argsort(many[a:b], kind="stable")[: n - -(-percent * n // 100) + 1]
                    rare = hashes[a:b][first[many[a:b][first] == 0]]
                    kind = 2 if n_common * (100 + percent) >= 2 * percent * n else int(100 * n_common >= percent * n)
                    shingles += [*rare.view(np.int64).tolist(), None]
                    rows += [i] * (len(rare) + 1)
                    kinds += [None] * len(rare) + [kind]
                ids, components = (batch[c].take(pa.array(rows, pa.int64())) for c in ("doc_id", "component"))
                yield pa.RecordBatch.from_arrays([ids, components, pa.array(shingles, pa.int64()), pa.array(kinds, pa.int8())], ["doc_id", "component", "shingle", "common"])
                row += len(splits) - 1

    return map_batches(known, post, "doc_id long, component long, shingle long, common byte")


def _rare_lists(posts: DataFrame) -> DataFrame:
    """The texts under each rare shingle that more than one group has."""
    lists = posts.where("shingle is not null").groupBy("shingle").agg(F.sort_array(F.collect_set("doc_id")).alias("members"), (F.min("component") < F.max("component")).alias("apart"))
    return _numbered(lists.where("apart").select("members"))


def _common_lists(posts: DataFrame, texts: DataFrame) -> DataFrame:
    """Lists in which texts apart from the largest group of a long list meet the rest, block by block, as far as common shingles alone may link them."""
    able = posts.join(texts.where("common > 0"), "doc_id")
    able = able.join(able.groupBy("pair").agg(F.max("common").alias("most")).where("most = 2").select("pair"), "pair", "left_semi")
    number, blocks, chunks = F.xxhash64("pair", "doc_id"), F.ceil(F.col("apart") / CHUNK), F.ceil(F.col("count") / CHUNK)
    whole = able.select("pair", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), F.pmod(number, chunks).alias("chunk"), "doc_id")
    apart = able.where("component <> largest").select("pair", F.pmod(number, blocks).alias("block"), F.explode(F.sequence(F.lit(0), chunks - 1)).alias("chunk"), "doc_id")
    return _numbered(whole.unionByName(apart).groupBy("pair", "block", "chunk").agg(F.sort_array(F.collect_set("doc_id")).alias("members")).where(F.size("members") > 1).select("members"))


def _with_members(lists: DataFrame, texts: DataFrame) -> DataFrame:
    """A row of ``texts`` for each list that its document is in, list by list."""
    rows = lists.select("list", F.explode("members").alias("doc_id")).join(texts, "doc_id")
    return rows.repartition("list").sortWithinPartitions("list")


def _each_list(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[list[int], list[bytes], np.ndarray]]:
    """The documents of each list of two or more, what ``column`` has of them, and which are to meet all others."""
    now, ids, values, groups = None, [], [], []
    for batch in batches:
        for key, doc, value, group in zip(*(batch[c].to_pylist() for c in ("list", "doc_id", column, "component"))):
            if key != now:
                if len(ids) > 1:
                    yield ids, values, np.array(groups)
                now, ids, values, groups = key, [], [], []
            ids.append(doc)
            values.append(value)
            groups.append(group)
    if len(ids) > 1:
        yield ids, values, np.array(groups)


def _apart(groups: np.ndarray) -> np.ndarray:
    """The places of texts outside the largest group; two texts of different groups have one of them."""
    names, place, n = np.unique(groups, return_inverse=True, return_counts=True)
    return np.flatnonzero(place != n.argmax())


def _agreeing(digests: np.ndarray, groups: np.ndarray) -> list[np.ndarray]:
    """The parts of two or more texts that hold together by agreeing in ``MATCHES`` coordinates, but for texts grouped already."""
    part = np.arange(len(digests))
    if len(digests) == 2:
        return [part] if np.count_nonzero(digests[0] == digests[1]) >= MATCHES else []
    for i in _apart(groups):
        near = np.count_nonzero(digests == digests[i], axis=1) >= MATCHES
        part[np.isin(part, part[near])] = part[i]
    return [np.flatnonzero(part == p) for p in np.flatnonzero(np.bincount(part) > 1)]


def _matched(classes: DataFrame, lists: DataFrame) -> DataFrame:
    """The lists' parts whose texts agree in enough coordinates."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (sorted(ids[i] for i in part) for ids, digests, groups in _each_list(batches, "digest")
                 for part in _agreeing(np.frombuffer(b"".join(digests), np.uint8).reshape(-1, COORDINATES), groups))
        for some in batched(parts, 1000):
            yield pa.RecordBatch.from_arrays([pa.array(some, pa.list_(pa.int64()))], ["members"])

    return _numbered(map_batches(_with_members(lists, classes), match, "members array<long>"))


def _linked(sets: list[np.ndarray], groups: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join all texts of a list which are similar, directly or through others, and not grouped already."""
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return [(0, 1)] if 100 * both >= percent * (len(sets[0]) + len(sets[1]) - both) else []
    n = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), n)
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    group, links = groups.copy(), []
    for i in _apart(groups).tolist():
        own = sets[i]
        lo, hi = np.searchsorted(shingles, own), np.searchsorted(shingles, own, side="right")
        lengths = hi - lo
        at = np.arange(lengths.sum()) + np.repeat(lo - np.cumsum(lengths) + lengths, lengths)
        both = np.bincount(owner[at], minlength=len(sets))
        for j in np.flatnonzero((100 * both >= percent * (n[i] + n - both)) & (group != group[i])):
            if group[j] != group[i]:
                links.append((i, int(j)))
                group[group == group[j]] = group[i]
        if (group == group[0]).all():
            break
    return links


def _unpacked(shingles: bytes) -> np.ndarray:
    """Shingle hashes of ``_BYTES`` bytes each as integers."""
    out = np.zeros((len(shingles) // _BYTES, 8), np.uint8)
    out[:, 8 - _BYTES :] = np.frombuffer(shingles, np.uint8).reshape(-1, _BYTES)
    return out.view("<u8").ravel()


def _links(docs: DataFrame, lists: DataFrame, groups: DataFrame, width: int, percent: int) -> DataFrame:
    """Confirm the lists' texts, whose ``component`` so far is in ``groups``, on their full shingle sets."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for hashes, splits in shingle_sets(batch["text"], width):
                short = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 8 - _BYTES :]
                own = [short[a:b].tobytes() for a, b in zip(splits[:-1], splits[1:])]
                yield pa.RecordBatch.from_arrays([batch["doc_id"][row : row + len(own)], batch["component"][row : row + len(own)], pa.array(own, pa.binary())], ["doc_id", "component", "shingles"])
                row += len(own)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = ((ids[i], ids[j]) for ids, own, known in _each_list(batches, "shingles") for i, j in _linked([_unpacked(x) for x in own], known, percent))
        for some in batched(links, 10_000):
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in some], pa.int64()) for k in (0, 1)], ["a", "b"])

    wanted = groups.join(lists.select(F.explode("members").alias("doc_id")).distinct(), "doc_id", "left_semi").select("doc_id", "component")
    shingles = map_batches(_text_sets(docs, wanted), sets, "doc_id long, component long, shingles binary")
    return map_batches(_with_members(lists, shingles), link, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per document: ``n_shingles``, the ``component_id`` of its group, and whether it is ``kept``.

    Texts are linked if their sets of ``width``-word shingles have a Jaccard
    similarity of ``percent`` or more; a group is everything reachable by
    links, and its least ``doc_id`` names it and is kept.  Texts without words,
    null ones included, are linked with nothing.  Rows that repeat a document
    get the same answer.  Other columns are ignored.
    """
    prints = staged(fingerprints(docs, width), "fingerprints")
    classes = staged(prints.where("n_shingles > 0 and doc_id is not null").groupBy("set_hash")
                     .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"), F.first("digest").alias("digest")), "classes")
    # Sets of under four shingles are this similar only if they are equal.
    least = -(-percent // (100 - percent)) if percent < 100 else 1 << 62
    signed = classes.where(F.col("n_shingles") >= least)
    posts = _posts(signed.select("doc_id", "signature"))
    long = _long_lists(posts)
    alone = signed.select("doc_id", F.col("doc_id").alias("component"), "digest")
    lists = staged(_matched(alone, _lists(posts, long)), "lists")
    groups = component_labels(_links(docs, lists, alone, width, percent)).withColumnRenamed("node", "doc_id")
    unmet = staged(_open_posts(long, groups), "open-posts")
    if not unmet.isEmpty():
        rare = staged(_rare_posts(docs, unmet.select("doc_id", "component").distinct(), width, percent), "rare-posts")
        met = _rare_lists(rare).unionByName(_common_lists(unmet, rare.where("shingle is null").select("doc_id", "common").distinct()))
        so_far = signed.select("doc_id", "digest").join(groups, "doc_id", "left").select("doc_id", F.coalesce("component", "doc_id").alias("component"), "digest")
        links = _links(docs, staged(_matched(so_far, staged(met, "open-lists")), "lists"), so_far, width, percent)
        groups = component_labels(links.unionByName(groups.toDF("a", "b"))).withColumnRenamed("node", "doc_id")
    named = (classes.join(groups, "doc_id", "left")
             .where("copies > 1 or component is not null")
             .select("set_hash", F.coalesce("component", "doc_id").alias("component")))
    component = F.coalesce("component", "doc_id")
    return (prints.select("doc_id", "n_shingles", "set_hash").join(named, "set_hash", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept")))
