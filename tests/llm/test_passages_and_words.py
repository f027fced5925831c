"""Repeated passages, hard negatives and spelling variants against plain Python, odd rows included.

All texts and vectors are made up for the tests.
"""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.llm import hard_negatives, spelling_variants, substring_dedup
from meterflow.llm.fm_index import FmIndex

ODD = ["", None, " \n\t ", "one", "A b\x0bC d", "x" * 100_000, "a b " * 3000]


def _docs(spark, texts):
    """Rows with names that operators use themselves, the last row repeated and without an id."""
    rows = [(i, t, -1, "old") for i, t in enumerate(texts)] + [(None, texts[-1], -1, "old")] * 2
    return spark.createDataFrame(rows, "doc_id long, text string, id long, gram string")


def test_index_counts_like_a_search():
    rng = np.random.default_rng(1)
    for _ in range(100):
        text = rng.integers(1, 4, rng.integers(10, 60))
        text[-1] = 0
        got = FmIndex(text, 6).matching_statistics(text, np.arange(len(text) - 1), 6)
        own = [int(x) for x in text]
        for end, length in enumerate(got.tolist()):
            if end >= 6:
                def times(n, end=end):
                    return sum(own[i : i + n] == own[end - n + 1 : end + 1] for i in range(len(own) - n + 1))
                assert length == max(n for n in range(7) if n == 0 or times(n) > 1)


@pytest.mark.parametrize("crowd", [substring_dedup.CROWD, 1])
def test_repeated_passages_match_a_count_of_all_windows(spark, monkeypatch, crowd):
    monkeypatch.setattr(substring_dedup, "CROWD", crowd)
    rng, width = random.Random(3), 12
    passages = [[f"p{rng.randrange(50)}" for _ in range(n)] for n in (9, 12, 13, 30, 80)]
    texts = []
    for _ in range(150):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(60))]
        for p in rng.sample(passages, rng.randrange(3)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = p[rng.randrange(4) :]
        texts.append(" ".join(words))
    docs = _docs(spark, texts + ODD)
    lists = [(r.doc_id, (r.text or "").encode().split()) for r in docs.collect()]
    count = Counter(tuple(w[i : i + width]) for _, w in lists for i in range(len(w) - width + 1))
    want = []
    for doc, words in lists:
        gone = {j for i in range(len(words) - width + 1) if count[tuple(words[i : i + width])] > 1 for j in range(i, i + width)}
        want.append((str(doc), len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    got = [(str(r.doc_id), r.n_words, sum(s.end - s.begin for s in r.spans), r.kept_text) for r in substring_dedup.remove_repeats(docs, width).collect()]
    assert sorted(got) == sorted(want)
    assert substring_dedup.remove_repeats(docs.limit(0), width).count() == 0


def test_hard_negatives_match_all_products(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 5))
    vectors = [(int(i), [float(x) for x in centres[i % 6] + 0.1 * rng.normal(size=5)], int(i % 4), "old") for i in range(600)]
    vectors += [(600, vectors[0][1], 0, "tie"), (601, None, 1, ""), (602, [1.0, None, 0.0, 0.0, 0.0], 1, ""), (603, [math.inf] * 5, 1, ""), (604, [0.0] * 5, None, ""), (700, [], 2, "")]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int, block string")
    got = sorted(tuple(r) for r in hard_negatives.mine(frame, F.col("vec_id") % 20 == 0, 3, 4, least_percent=90, block=16).collect())
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in vectors[:601]]
    want = []
    for i, v, label in rows:
        if i % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in rows if j != i)
            for less, j, _ in [s for s in scores if s[2] == label][:3]:
                found = [s for s in scores if s[2] != label and -90 * less <= -100 * s[0] <= -100 * less][:4]
                want += [(i, j, rank, k, -less, -score) for rank, (score, k, _) in enumerate(found, 1)]
    assert got == sorted(want) and got
    assert hard_negatives.mine(frame.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_variants_match_all_pairs_of_words(spark):
    rng = random.Random(6)
    right = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(5, 9))) for _ in range(80)] + ["banana", "anana", "aaaaa", "aaaaaa"]
    texts = []
    for _ in range(400):
        words = []
        for word in rng.choices(right, weights=range(1, len(right) + 1), k=20):
            at = rng.randrange(len(word))
            words.append(word if rng.random() < 0.7 else word[:at] + rng.choice(["", "b", "Xa"]) + word[at + 1 :])
        texts.append(", ".join(words))
    docs = _docs(spark, texts + ["", None, "É1 ABCDE " * 5, *["y" * 63 + " " + "yz" * 32, "y" * 64 + " " + "yz" * 32 + "y"] * 3, "z" * 50_000])
    count = Counter(w for r in docs.collect() for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")))
    n = {w: k for w, k in count.items() if len(w) >= 5 and k >= 3}
    letters = {c for w in n for c in w}
    near = defaultdict(set)
    for w in n:
        for i in range(len(w) + 1):
            near[w] |= {v for v in {w[:i] + w[i + 1 :], *(w[:i] + c + w[i + k :] for c in letters for k in (0, 1))} if v in n and v != w}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in best.items() if n[v] >= 2 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    got = {tuple(r) for r in spelling_variants.group_variants(docs).collect()}
    assert got == {(w, form.get(w), root(w), k, len(near[w]), n.get(form.get(w))) for w, k in n.items()} and form
    assert spelling_variants.group_variants(docs.limit(0)).count() == 0
