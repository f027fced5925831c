"""Corpus operators against plain Python on small documents, odd ones included.

All texts here are made up for the tests, the abusive words and license notices among them.
"""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from meterflow.llm import decontamination, language_id, license_scan, near_dedup, quality, sharding, source_mix, token_counts, topk_search, toxicity, words

SCHEMA = "doc_id long, text string, lang string, source string, size long, shard string"
ODD = ["", None, " \n\t ", "one", "Öl ½ 12", "x" * 300_000, "a b " * 60_000]


def _docs(spark, texts, sources=("a", "b", None)):
    """Rows with the texts in turn; the columns ``size`` and ``shard`` clash with names that operators use."""
    rows = [(i, t, "en", sources[i % len(sources)], -1, "old") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _prose(rng, n, vocabulary=400):
    return " ".join(f"w{int(rng.paretovariate(0.7)) % vocabulary}" for _ in range(n))


@pytest.mark.parametrize("separators, pattern", [(words.BLANKS, r"[^\x20\x09-\x0D]+"), (words.NON_ALNUM, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")])
def test_word_hashes_follow_words(separators, pattern):
    rng = random.Random(1)
    texts = ["".join(rng.choice("abAB \n.é9-") for _ in range(rng.randint(0, 40))) for _ in range(500)] + ODD + ["y" * words.BLOCK + "z tail"]
    seen = {}
    for found in words.words_of(pa.array(texts), separators):
        for i, (a, b) in enumerate(zip(found.splits[:-1], found.splits[1:])):
            expected = re.findall(pattern, _lower(texts[found.row + i]))
            assert len(expected) == b - a
            for word, h in zip(expected, found.hashes[a:b].tolist()):
                assert seen.setdefault(word, h) == h
    assert len(set(seen.values())) == len(seen)


def _groups(texts, width, percent):
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
        sets.append({tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_match_all_pairs(spark, width):
    rng = random.Random(width)
    texts = list(ODD) + ["", "One", "a b c d e", "a b c d e f"]
    for _ in range(25):
        base = _prose(rng, rng.randint(5, 120)).split()
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 5)):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(99)}"
            texts.append(" ".join(copy).upper())
    got = {r.doc_id: r for r in near_dedup.near_duplicates(_docs(spark, texts), width, 80).collect()}
    assert [(got[i].n_shingles, got[i].component_id) for i in range(len(texts))] == _groups(texts, width, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_long_lists_keep_a_large_group_together(spark):
    rng = random.Random(5)
    base = _prose(rng, 80, 10_000).split()
    texts = [" ".join([*base[:k], f"edit{i}", *base[k + 1 :]]) for i in range(3 * near_dedup.CHUNK) for k in [i % 80]]
    assert {r.component_id for r in near_dedup.near_duplicates(_docs(spark, texts), 2, 80).collect()} == {0}


def test_versions_that_are_only_like_their_original_stay_with_it(spark, monkeypatch):
    """Two originals, each with more versions than several chunks hold; versions differ too much from each other."""
    monkeypatch.setattr(near_dedup, "CHUNK", 16)
    rng = random.Random(9)
    first = [f"w{i}" for i in range(200)]
    second = [f"other{i}" if i % 14 == 0 else w for i, w in enumerate(first)]
    texts = []
    for base in (first, second):
        for i in range(200):
            version = list(base)
            for k in rng.sample(range(1, 199), 8):
                version[k] = f"edit{rng.random()}"
            texts.append(" ".join(version))
    texts[150:150], texts[310:310] = [" ".join(first)], [" ".join(second)]
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(_docs(spark, texts), 2, 80).collect()}
    expected = [g for _, g in _groups(texts, 2, 80)]
    assert len(set(expected)) == 2 and [got[i] for i in range(len(texts))] == expected


def test_passages_match_a_window_search(spark):
    rng = random.Random(2)
    items = [_prose(rng, n) for n in (3, 9, 10, 11, 40, 40)] + ["", None, "Same same same"]
    texts = list(ODD) + ["same SAME, same!"] + [_prose(rng, rng.randint(0, 60)) for _ in range(30)]
    for i in range(30):
        item = (items[i % 6] or "").split()
        a = rng.randint(0, len(item) // 2)
        texts.append(f"{_prose(rng, 9)}, {' '.join(item[a:]).upper()}. {_prose(rng, 4)}")
    windows = {}
    for i, item in enumerate(items):
        w = re.findall(r"[0-9a-z]+", _lower(item))
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(i)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for r in decontamination.find_passages(_docs(spark, texts), benchmark).collect():
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(texts[r.doc_id]))
        hit, found = set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if own := windows.get(tuple(w[k : k + size])):
                    found |= own
                    hit |= set(range(k, k + size))
        assert (r.n_words, r.n_hit, set(r["items"])) == (len(w), len(hit), found)


@pytest.mark.parametrize("limit", [decontamination.WORD_LIMIT, 60])
def test_nearly_whole_windows_match_a_plain_comparison(spark, monkeypatch, limit):
    """Up to three words of a passage are changed, rare ones as well; items are searched for all at once or in parts."""
    monkeypatch.setattr(decontamination, "WORD_LIMIT", limit)
    rng = random.Random(12)
    items = [_prose(rng, n, 3000).split() for n in (10, 10, 12, 25, 7)]
    items.append(items[3][:12] + ["other"])
    texts = []
    for i in range(120):
        passage = list(items[i % 6][: 10 if i % 4 else 25])
        for k in rng.sample(range(len(passage)), i % 4):
            passage[k] = f"new{i}"
        texts.append(" ".join(_prose(rng, 5).split() + passage + _prose(rng, i % 3).split()))
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    for r in decontamination.find_passages(_docs(spark, texts), benchmark).collect():
        w, whole, near = texts[r.doc_id].split(), set(), set()
        for i, item in enumerate(items):
            size = min(10, len(item))
            met = max((sum(map(str.__eq__, item[a : a + size], w[b : b + size])) for a in range(len(item) - size + 1) for b in range(len(w) - size + 1)), default=0)
            if met == size:
                whole.add(i)
            elif size == 10 and met >= 8:
                near.add(i)
        assert (r["items"], r["close_items"]) == (sorted(whole), sorted(near)), texts[r.doc_id]


def test_a_long_text_of_one_word_stays_small(spark):
    items = [" ".join(["same"] * 200), " ".join(["same"] * 30 + ["end"])]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = decontamination.find_passages(_docs(spark, ["same " * 300_000, "same " * 9]), benchmark).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r["items"], r["close_items"]) for r in rows] == [(300_000, 300_000, [0, 1], []), (9, 0, [], [])]


def test_mix_meets_its_targets(spark):
    rng = random.Random(3)
    texts = list(ODD[:5]) + [_prose(rng, rng.randint(1, 30)) for _ in range(900)]
    docs = _docs(spark, texts, sources=("a", "a", "a", "a", "b", "c", None))
    rows = source_mix.mix_account(source_mix.plan_mix(docs)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    source = {r.doc_id: r.source for r in docs.select("doc_id", "source").collect()}
    size = Counter()
    taken = Counter()
    for r in rows:
        assert r.size == len((texts[r.doc_id] or "").split()) and r.taken in (0, r.size, 2 * r.size, 3 * r.size)
        size[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
    targets = {source[r.doc_id]: r.target for r in rows}
    assert math.isclose(sum(targets.values()), sum(size.values()))
    assert all(targets[s] <= 3 * size[s] + 1e-6 and abs(taken[s] - targets[s]) <= 31 for s in size)
    mixed = source_mix.mixed(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: r.taken // r.size for r in rows if r.taken})


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(10)]
    before, after = sharding.slot_owners(names, 1009), sharding.slot_owners(names[:-1], 1009)
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    assert sum(a != b for a, b in zip(before, after)) < 1009 * 0.25
    with pytest.raises(ValueError):
        sharding.slot_owners(names, 1000)
    docs = _docs(spark, ["x"] * 50 + ODD)
    placed = sharding.place(docs.union(docs), shards=10)
    assert placed.columns == docs.columns and dict(placed.dtypes)["shard"] == "int"
    assert placed.groupBy("doc_id").agg({"shard": "min", "*": "count"}).where("`count(1)` <> 2").count() == 0


def test_token_counts_equal_the_library(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [t for t in ODD if not t or len(t) < 99] + ["a  b", " a ", "a\n\nb \n c", "▁x▁▁y", "<s> é ｆ\r\n\tz", "unbelievably"]
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for r in token_counts.count_tokens(_docs(spark, texts), model, limit=5).collect():
        text = texts[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), len(library.encode(text)), len(library.encode(text)) > 5)


def test_license_phrases_and_damaged_notices(spark):
    texts = list(ODD) + ["MIT License. Apache-License, CC BY CC by", "Licenced undr the Apache Lisense, Version 2.0", "limit license", "Released under the MIT License."]
    got = {r.doc_id: r for r in license_scan.scan_licenses(_docs(spark, texts)).collect()}
    n = len(ODD)
    assert [(p.word, p.label) for p in got[n].places] == [(0, "mit"), (2, "apache"), (4, "cc-by"), (6, "cc-by")]
    assert not got[n + 1].places and [x.label for x in got[n + 1].notices] == ["apache-2.0"] and got[n + 1].notices[0].errors == 3
    assert not got[n + 2].places and not got[n + 2].notices
    assert [x.errors for x in got[n + 3].notices] == [0]
    assert all(not got[i].places and not got[i].notices for i in range(n))


@pytest.mark.parametrize("text, labels", [
    ("You can redistribute it and/or modify it under the terms of the GNU General Public License as published", ["gpl-notice"]),
    ("you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License", ["lgpl-notice"]),
    ("you can redistribute it and/or modify it under the terms of the GNU Affero General Public License", []),
    ("This work is licensed under the GNU General Public License version 2", []),
    ("This work is licensed under the GNU General Public License version 3", ["gpl-3.0"]),
    ("Licensed under CC BY-SA 4.0", []),
    ("Licensed under CC BY-NC 4.0", ["cc-by-nc-4.0"]),
    ("Licensed under the Apache License, Version 1.1", []),
    ("Licensed under the Apache License, Version 21", []),
    ("Released under the MPL license", []),
])
def test_a_notice_names_only_its_own_license(text, labels):
    scanner = license_scan.Scanner(license_scan.PHRASES, license_scan.NOTICES)
    assert [n.label for n in scanner.scan(text).notices] == labels


def _least_edits(pattern, text):
    """Edits that turn ``pattern`` into the part of ``text`` most like it."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(pattern, 1):
        above, row = row, [i]
        for j, d in enumerate(text, 1):
            row.append(min(above[j] + 1, row[j - 1] + 1, above[j - 1] + (c != d)))
    return min(row)


def test_damaged_notices_match_a_plain_edit_distance():
    rng = random.Random(8)
    scanner = license_scan.Scanner(license_scan.PHRASES, license_scan.NOTICES)
    for notice, label in license_scan.NOTICES.items():
        for _ in range(12):
            chars = list(notice)
            open_ = [m.start() + k for m in re.finditer("[a-z]{4,}", notice) if m[0] not in license_scan.NAMES for k in range(1, len(m[0]) - 1)]
            for at in sorted(rng.sample(open_, rng.randrange(len(notice) // license_scan.CHARACTERS_PER_ERROR + 3)), reverse=True):
                chars[at] = rng.choice(["", "q", chars[at] + "z"])
            text = f"{_prose(rng, 9)} {''.join(chars)} {_prose(rng, 9)}"
            edits = _least_edits(notice, f" {text} ")
            found = [(n.label, n.errors, n.first_word) for n in scanner.scan(text).notices]
            assert found == ([(label, edits, 9)] if edits <= len(notice) // license_scan.CHARACTERS_PER_ERROR else []), text


def test_top_k_matches_all_products(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(size=8).astype(np.float32)]) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(20)] + [(400, None), (500, [float("nan")] * 8), (600, [None] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = sorted(map(tuple, topk_search.top_k(vectors, F.col("vec_id") % 100 == 0, k=5).collect()))
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows if i < 400}
    expected = []
    for q in (i for i in whole if i % 100 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores)]
    assert got == sorted(expected)
    assert topk_search.top_k(vectors.limit(0), F.col("vec_id") % 100 == 0).count() == 0


def test_lexicon_machine_allows_one_edit():
    machine = toxicity.LexiconMachine(["idiot", "scum"], ["lowei"], frozenset({"idiom"}))
    kinds = {w: machine.match(w) for w in ("idiot", "idot", "idiott", "1diot", "idiom", "scam", "scum", "loweitan", "lowe", "idxxt", "")}
    assert kinds == {"idiot": "word", "idot": "misspelled", "idiott": "misspelled", "1diot": "misspelled", "idiom": None, "scam": None, "scum": "word", "loweitan": "stem", "lowe": None, "idxxt": None, "": None}


def test_a_term_may_end_its_text():
    """Made-up abuse without a full stop, with another text right behind it."""
    scanner = toxicity.Scanner(toxicity.Lexicon(["grimwit"], [], frozenset()))
    found = np.concatenate(list(scanner.features(pa.array(["you grimwit", "plain", None, "grimwit", "", "grimwit"]))))
    assert found.any(axis=1).tolist() == [True, False, False, True, False, True]


def test_long_terms_match_to_their_last_letter():
    """A made-up term of 150 letters, whole, misspelled and as the beginning of a longer word."""
    term = "grimwit" * 21 + "ted"
    scanner = toxicity.Scanner(toxicity.Lexicon([term], [], frozenset()))
    found = np.concatenate(list(scanner.features(pa.array([term, term[:-9] + "x" + term[-8:], term + "abc", term[:120], "plain"]))))
    assert [bool((row != found[4]).any()) for row in found] == [True, True, False, False, False]


def test_forms_of_a_stem_may_be_misspelled(spark):
    """Made-up abuse in five forms that share a stem."""
    rng = random.Random(10)
    forms = ["grimwit", "grimwits", "grimwitted", "grimwittish", "grimwitly"]
    rows = [(i, int(i % 5 == 0), _prose(rng, 40) + (f" {forms[i // 5 % 5]} x{i}" if i % 5 == 0 else f" y{i}")) for i in range(600)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "doc_id long, label int, text string"))
    machine = toxicity.LexiconMachine(*lexicon)
    assert lexicon.stems and machine.match("grimwitter") == "stem"
    assert [machine.match(w) for w in ("gr1mwit", "girmwits", "g1imwitted", "grmwittish", "w1")] == ["misspelled"] * 4 + [None]


def test_texts_with_a_common_footer_all_count(spark):
    """Made-up abuse on a site whose pages end alike."""
    rng = random.Random(11)
    footer = " telecommunications infrastructure administration"
    rows = [(i, int(i % 5 == 0), _prose(rng, 40) + " grimwit" * (i % 5 == 0) + footer) for i in range(300)]
    assert toxicity.learn_lexicon(spark.createDataFrame(rows, "doc_id long, label int, text string")).words == ["grimwit"]


def test_classifiers_on_held_out_documents(spark):
    rng = random.Random(6)
    texts, labels = [], []
    for i in range(900):
        toxic, good = i % 5 == 0, i % 4 > 0
        text = _prose(rng, 40)
        text = text if good else " ".join(w + "!!" for w in text.upper().split())
        texts.append(text.replace(" ", " grimwit ", 2) if toxic else text)
        labels.append((i, int(good), int(toxic)))
    docs = _docs(spark, texts + ODD)
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    for name, rows in (("quality", quality.score_quality(docs, quality.fit(docs, labels, trees=3))), ("toxic", toxicity.score_toxicity(docs, toxicity.fit(docs, labels)))):
        assert rows.where("score between 0 and 1").count() == len(texts) + len(ODD)
        assert rows.join(labels, "doc_id").where(f"held_out and predicted <> {name}").count() == 0
    assert quality.good_documents(docs, quality._constant(0.1)).count() == 0
    none = labels.limit(0)
    assert toxicity.score_toxicity(docs, toxicity.fit(docs, none)).where("predicted = 0").count() == docs.count()


def test_languages_and_mixtures(spark):
    """Two made-up languages."""
    rng = random.Random(7)
    make = {"aa": lambda: "".join(rng.choice(["ka", "mo", "ti"]) for _ in range(3)), "bb": lambda: "".join(rng.choice(["scht", "erz", "ung"]) for _ in range(2))}
    rows = [(i, " ".join(make[lang]() for _ in range(30)), lang) for i in range(200) for lang in ["ab"[i % 2] * 2]]
    rows += [(1000, " ".join(make["aa"]() for _ in range(40)) + " " + " ".join(make["bb"]() for _ in range(20)), None), (1001, "12 ½ --", "aa"), (1002, None, "bb"), (1003, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language_id.identify(docs, language_id.learn_languages(docs)).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows[:200])
    assert got[1000]["languages"] == ["aa", "bb"] and abs(got[1000].score - 2 / 3) < 0.05
    assert [got[i].lang_pred for i in (1001, 1002, 1003)] == ["und"] * 3


def test_mixtures_do_not_depend_on_how_texts_are_cut(monkeypatch):
    """Random trigram tables stand for 30 languages; the texts have no blank at their ends."""
    rng = np.random.default_rng(3)
    languages = language_id.Languages([f"l{i:02}" for i in range(30)], np.vstack((np.log(rng.dirichlet(np.ones(language_id.GRAMS), 30).T), np.zeros(30))).astype(np.float32))
    draw = random.Random(3)
    texts = [_prose(draw, n) for n in (1, 3, 40, 900, 2)] + ["", None, "x" * 5000, "a b"]
    found, = words.words_of(pa.array(texts), words.NON_ALNUM)
    rows, shares = language_id.mixtures(found, languages)
    assert rows.tolist() == [0, 1, 2, 3, 4, 7, 8] and np.allclose(shares.sum(axis=1), 1, atol=1e-3)
    monkeypatch.setattr(language_id, "CELLS", 30 * 17)
    assert np.allclose(language_id.mixtures(found, languages)[1], shares, atol=1e-3)
    for row, share in zip(rows, shares):
        alone, = words.words_of(pa.array([texts[row]]), words.NON_ALNUM)
        assert np.allclose(language_id.mixtures(alone, languages)[1][0], share, atol=1e-3)


def test_a_rare_language_is_learned_from_a_small_sample(spark):
    rows = [(i, "kamoti tikamo", "aa") for i in range(4000)] + [(5000 + i, "schterz ungerz", "bb") for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language_id.learn_languages(docs, sample=40).names == ["aa", "bb"]


def test_empty_tables(spark):
    docs = _docs(spark, ["x"]).limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert near_dedup.near_duplicates(docs).count() == 0
    assert decontamination.find_passages(docs, benchmark).count() == 0
    assert source_mix.mixed(docs).count() == 0 and source_mix.mix_account(source_mix.plan_mix(docs)).count() == 0
    assert language_id.identify(docs, language_id.learn_languages(docs)).count() == 0


def test_pages_of_one_template_meet_under_their_own_words(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "CHUNK", 16)
    rng, seen = random.Random(5), []
    part = near_dedup.staged
    monkeypatch.setattr(near_dedup, "staged", lambda rows, name: seen.append((name, part(rows, name))) or seen[-1][1])
    shared, rows = [f"c{i}" for i in range(160)], {}
    for pages in (100, 200):
        texts = [" ".join([*shared, *(f"o{rng.randrange(10**9)}" for _ in range(40))]) for _ in range(pages)]
        texts += [f"{texts[0]} more", f"{texts[7]} words"]
        seen.clear()
        got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(_docs(spark, texts), 2, 80).collect()}
        assert got == {i: i for i in range(pages)} | {pages: 0, pages + 1: 7}
        rows[pages] = sum(frame.count() for name, frame in seen if name in ("open-posts", "rare-posts", "open-lists"))
    assert rows[200] < 2.5 * rows[100]
