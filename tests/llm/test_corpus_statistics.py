"""Host rules, collocations, whitening, tiling and the pipeline's row filters against plain versions.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from ledgerspark.llm.collocations import collocations
from ledgerspark.llm.hostrules import host_rates, judged_texts
from ledgerspark.llm.leaks import tiled_words, without_leaks
from ledgerspark.llm.toxicity import without_toxic
from ledgerspark.llm.whitening import whiten, whitened_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, host string, n long, words string"


def made_up_documents(seed: int = 5) -> list[tuple]:
    """Texts with repeated words, lines and pieces, and odd rows: null, empty, blank, repeated, no id, one long text."""
    rng = random.Random(seed)
    words = ["a", "B", "cé", "d#", "ee", "$", "F", "gg"]
    texts: list[str | None] = []
    for _ in range(60):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 12))) + rng.choice(["", ".", ", x", "\t"]) for _ in range(rng.randint(1, 9))]
        texts.append(rng.choice(["\n", ";", " \r\n"]).join(parts))
    texts += [None, "", " \t\n", "one", "ab " * 400_000, " ".join(f"w{k}" for k in range(60))]
    rows = [(k, t, rng.choice(["en", "de", None]), rng.choice(["s1", "s2", None]), "clash", 1, "clash") for k, t in enumerate(texts)]
    return rows + [rows[3], (None, texts[4], "en", "s1", None, None, None)]


def test_text_counts_match_plain_ones(spark):
    rows = made_up_documents()
    got = Counter(tuple(r) for r in judged_texts(spark.createDataFrame(rows, DOCS), most_failures=2.0).collect())
    want = Counter()
    for row in rows:
        text = row[1] or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = list(zip(words, words[1:], words[2:]))
        often, covered = Counter(windows), set()
        for k, window in enumerate(windows):
            if often[window] > 1:
                covered |= {k, k + 1, k + 2}
        failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
        counts = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))
        want[(row[0], *counts, failed, not failed)] += 1
    assert got == want
    assert judged_texts(spark.createDataFrame([], DOCS)).count() == 0


def test_hosts_that_fail_lose_their_good_texts(spark):
    good, bad = " ".join(f"w{k}" for k in range(60)), "short"
    rows = [("good", good)] * 40 + [("bad", bad)] * 40 + [("bad", good), ("new", bad), ("new", good), (None, good)]
    docs = spark.createDataFrame([(k, text, host) for k, (host, text) in enumerate(rows)], "doc_id long, text string, source string")
    kept = {r.doc_id for r in judged_texts(docs, most_failures=0.7).where("kept").collect()}
    assert kept == {*range(40), 82, 83}


def test_rates_of_small_hosts_are_drawn_to_the_mean(spark):
    rows = [("x", k < 10) for k in range(100)] + [("y", k < 60) for k in range(100)] + [("z", True)]
    rates = {r.host: r.rate for r in host_rates(spark.createDataFrame(rows, "host string, base_failed boolean")).collect()}
    assert 0.1 < rates["x"] < 0.15 and 0.55 < rates["y"] < 0.6 and 0.35 < rates["z"] < 0.9
    alike = [(str(h), k < 2) for h in range(5) for k in range(10)]
    rates = host_rates(spark.createDataFrame(alike, "host string, base_failed boolean")).collect()
    assert all(abs(r.rate - 0.2) < 1e-9 for r in rates)


def plain_collocations(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    lower = {k: k + 32 for k in range(65, 91)}
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        parts = {p[i : i + m] for p, a in often.items() for m in range(2, len(p)) for i in range(len(p) - m + 1) if 100 * a >= 80 * f[p[i : i + m]]}
        found = []
        for p, a in often.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        ranked = sorted(x for x in found if tuple(x[2].decode().split(" ")) not in parts)[:top]
        out += [(lang, k + 1, p.decode(), -a, left, right, totals[lang], -score) for k, (score, a, p, left, right) in enumerate(ranked)]
    return sorted(out)


def test_collocations_match_a_plain_count(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, DOCS)
    got = sorted(map(tuple, collocations(docs, least=5, top=40).collect()))
    assert got == plain_collocations(rows, 5, 40) and len(got) > 20
    assert collocations(docs.limit(0)).count() == 0


def test_whitened_vectors_match_a_local_decomposition(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 0.5]).astype(np.float32).tolist()
    rows = [(k, v, "x") for k, v in enumerate(vectors)] + [(None, vectors[0], None), (7, vectors[7], None)]
    odd = [(900, None, None), (901, [1.0, None] * 3, None), (902, [float("nan")] * 6, None), (903, [float("inf")] * 6, None), (904, [], None), (905, [1.0], None)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, whitened string")
    got = whitened_components(whiten(frame, components=4)).collect()
    x = np.floor(64 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(0)
    centred = (x * n - sums) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-values)[:4]
    want = centred @ directions[:, order] / np.sqrt(values[order])
    table = np.zeros((300, 4))
    for r in got:
        if r.vec_id is not None:
            table[r.vec_id, r.component - 1] = r.whitened
            assert r.deviation == int(((x[r.vec_id] * n - sums) ** 2).sum()) and r.n == n and r.identity_error < 1e-9
            assert abs(r.explained - values[order][r.component - 1] / values.sum()) < 1e-12
    assert len(got) == 4 * n
    assert np.allclose(table * np.sign((table * want[:300]).sum(0)), want[:300], atol=1e-9)
    assert whiten(frame.limit(0)) is None and whiten(frame.where("vec_id = 1")) is None
    assert whitened_components(None).count() == 0


def test_tiling_matches_a_search_of_all_matches():
    def plain(text: list[int], pattern: list[int], least: int) -> int:
        free = [[True] * len(text), [True] * len(pattern)]
        while True:
            best = (0, 0, 0)
            for i in range(len(text)):
                for j in range(len(pattern)):
                    k = 0
                    while i + k < len(text) and j + k < len(pattern) and free[0][i + k] and free[1][j + k] and text[i + k] == pattern[j + k]:
                        k += 1
                    best = max(best, (k, -i, -j))
            size, i, j = best[0], -best[1], -best[2]
            if size < least:
                return free[1].count(False)
            free[0][i : i + size] = free[1][j : j + size] = [False] * size

    rng = random.Random(2)
    for _ in range(300):
        words = rng.choice([1, 2, 3, 6])
        text, pattern = ([rng.randrange(words) for _ in range(rng.randint(1, 25))] for _ in range(2))
        least = rng.randint(1, 5)
        assert tiled_words(np.array(text, np.uint64), np.array(pattern, np.uint64), least) == plain(text, pattern, least)
    # Cubic time would take most of a minute here.
    assert tiled_words(np.full(4000, 7, np.uint64), np.full(400, 7, np.uint64), 5) == 400


def test_toxic_and_leaked_rows_go_whatever_their_ids(spark):
    rng = random.Random(4)
    words = [f"word{k}" for k in range(50)]
    clean = [" ".join(rng.choices(words, k=20)) for _ in range(120)]
    toxic = [text + " nasty vile nasty" for text in clean[:60]]
    rows = [(k, t, "x") for k, t in enumerate(clean + toxic)]
    labels = spark.createDataFrame([(k, 1, int(k >= 120)) for k in range(180)], "doc_id long, quality int, toxic int")
    extra = [(None, toxic[0] + " a", "no id"), (500, toxic[1] + " b", "shared"), (500, clean[1] + " c", "shared"), (None, None, "null")]
    docs = spark.createDataFrame(rows + extra, "doc_id long, text string, row string")
    kept = without_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert {r.text for r in kept.where("doc_id IS NULL OR doc_id = 500").collect()} == {clean[1] + " c", None}
    assert kept.where(F.col("text").contains("nasty")).count() == 0 and kept.count() >= 115

    benchmark = spark.createDataFrame([(1, " ".join(words[:15])), (2, None)], "item_id long, text string")
    leaked = spark.createDataFrame([(None, "x " + " ".join(words[:15]), "a"), (5, "y " + " ".join(words[:15]), "b"), (5, "clean", "c")], docs.schema)
    assert [tuple(r) for r in without_leaks(leaked, benchmark).collect()] == [(5, "clean", "c")]
