"""Corpus operators against brute force, round trips and held-out rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerspark.llm import substrings
from ledgerspark.llm.bytepair import decoded, encoded, read_ranks
from ledgerspark.llm.chat import conversation_digests, escape, packed_conversations, parse_turns, unescape, unpacked_conversations
from ledgerspark.llm.leaks import benchmark_leaks
from ledgerspark.llm.lines import without_repeated_lines
from ledgerspark.llm.nearest import top_products
from ledgerspark.llm.sharding import assign_shards
from ledgerspark.llm.similar import one_per_group, similar_documents
from ledgerspark.llm.substrings import without_repeats
from ledgerspark.llm.tokenstore import AddressableIds, read_documents, tokens_at, write_token_files
from ledgerspark.llm.toxicity import toxicity_model, toxicity_scores

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "doc_id long, text string, shard string, component_id string, _copy int"


def made_up_texts(n: int = 150, seed: int = 3) -> list[tuple]:
    """Texts with copies, near copies, shared passages, and odd rows: null, empty, blank, repeated, no id."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(400)]
    texts: list[str | None] = []
    passage = " ".join(rng.choices(words, k=60))
    for _ in range(n):
        kind = rng.random()
        if kind < 0.25 and texts:
            copy = rng.choice([t for t in texts if t]).split(" ")
            copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
        elif kind < 0.35 and texts:
            texts.append(rng.choice(texts))
        else:
            lines = ["x" + " ".join(rng.choices(words, k=rng.randint(1, 25))) for _ in range(rng.randint(1, 6))]
            texts.append("\n".join(lines) + (passage if kind > 0.9 else ""))
    texts += [None, "", "  \n\t ", "aaaa " * 150, "one", "Two words", "TWO words", "\n\n\n\n\n\n"]
    rows = [(i, t, "s", "c", 1) for i, t in enumerate(texts)]
    return rows + [rows[0], (None, texts[1], None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_similar_documents_match_all_pairs(docs, rows, nothing):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    known = {i: shingles(t) for i, t, *_ in rows if i is not None}
    component = {i: i for i in known}
    changed = True
    while changed:
        changed = False
        for a, x in known.items():
            for b, y in known.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y) and component[b] < component[a]:
                    component[a], changed = component[b], True
    found = [tuple(r) for r in similar_documents(docs).collect()]
    assert len(found) == len(rows)
    assert {r for r in found if r[0] is not None} == {(i, len(s), component[i]) for i, s in known.items()}
    assert similar_documents(nothing).count() == 0
    kept = one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} - {None} == {i for i in known if component[i] == i}


@pytest.mark.parametrize("length", [200])
def test_repeated_strings_match_a_search_of_every_position(docs, rows, nothing, length):
    texts = [(i, (t or "").encode()) for i, t, *_ in rows]
    times = Counter(t[k : k + length] for _, t in texts for k in range(len(t) - length + 1))
    want = []
    for i, t in texts:
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if times[t[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        want.append((i, bytes(c for c, g in zip(t, gone) if not g), len(re.findall(b"\1+", gone))))
    found = [(r["doc_id"], bytes(r["kept"]), len(r["spans"])) for r in without_repeats(docs, length=length).collect()]
    assert sorted(found, key=str) == sorted(want, key=str)
    assert any(n for *_, n in want)
    assert without_repeats(nothing).count() == 0


def test_surroundings_of_a_common_passage_are_not_held_together(spark, monkeypatch):
    compared = substrings._borders

    def watched(length):
        def watch(batches):
            for batch in batches:
                assert max(Counter(batch.column("follows").to_pylist()).values(), default=0) <= 256
                yield batch

        return lambda batches: compared(length)(watch(batches))

    monkeypatch.setattr(substrings, "_borders", watched)
    rng = random.Random(5)
    passage = "".join(rng.choices("abcdefgh", k=190))
    texts = ["".join(rng.choices("abcdefgh", k=300)) + passage + "".join(rng.choices("abcdefgh", k=300)) for _ in range(400)]
    texts.append(texts[0][250:600])
    found = without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in found.collect() if r["spans"]} == {0: [(250, 600)], 400: [(0, 350)]}


def test_texts_with_one_id_and_equal_short_hashes_stay_apart(spark):
    passage = "\n".join(c * 80 for c in "abc")
    n = F.col("id").cast("string")
    other = F.concat_ws("\n", *[F.sha2(F.concat(n, F.lit(k)), 256) for k in "1234"])
    made = spark.range(200_000).select(F.concat(F.lit(passage + "\n"), n).alias("text"), other.alias("other"))
    first, second = made.select("text", F.hash("text").alias("h")), made.select("other", F.hash("other").alias("h"))
    text, other = first.join(second, "h").select("text", "other").first()
    docs = spark.createDataFrame([(0, passage), (5, text), (5, other)], "doc_id long, text string")
    number = text.split("\n")[-1]
    assert {r["text"] for r in without_repeated_lines(docs).collect()} == {passage, number, other}
    assert {bytes(r["kept"]).decode() for r in without_repeats(docs).collect()} == {"", "\n" + number, other}


def test_later_line_windows_go(spark, nothing):
    texts = ["a\nb\nc\nd", "x\na\nb\nc\ny", "b\nc\nd\ne", "a\nb", None, "", "q\nq\nq\nq\nq", "\n\n\n", "\n\n\n"]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_lines int")
    found = {r["doc_id"]: (r["text"], r["n_removed"]) for r in without_repeated_lines(docs).collect()}
    assert found == {
        0: ("a\nb\nc\nd", 0), 1: ("x\ny", 3), 2: ("e", 3), 3: ("a\nb", 0), 4: (None, 0),
        5: ("", 0), 6: ("q", 4), 7: ("\n\n\n", 0), 8: ("\n\n\n", 0),
    }
    assert without_repeated_lines(nothing).count() == 0


def test_later_copies_of_short_texts_go(spark):
    texts = ["a b", "a b", "c\nd", "c\nd", "c", "c\nd\n", "a b\nx\ny", " ", " "]
    found = without_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [(r["text"], r["n_removed"]) for r in found.orderBy("doc_id").collect()] == [
        ("a b", 0), ("", 1), ("c\nd", 0), ("", 2), ("c", 0), ("c\nd\n", 0), ("a b\nx\ny", 0), (" ", 0), (" ", 0)
    ]


def test_shards_are_full_and_few_rows_move(spark, docs, nothing):
    ids = spark.range(5000).withColumnRenamed("id", "key")
    before, after = ({r["key"]: r["shard"] for r in assign_shards(ids, "key", n, 0.1).collect()} for n in (8, 9))
    assert sum(before[k] != after[k] for k in before) < 0.3 * len(before)
    hot = spark.createDataFrame([(None if i % 3 else 7, "t") for i in range(1000)], "key long, Slot string")
    for frame, key in ((hot, "key"), (docs, "doc_id"), (ids, "key")):
        slots = {}
        for row in assign_shards(frame, key, 7).collect():
            slots.setdefault(row["shard"], []).append(row["slot"])
        sizes = [len(s) for s in slots.values()]
        assert sum(sizes) == frame.count() and max(sizes) - min(sizes) <= 1
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert assign_shards(nothing, "doc_id", 3).count() == 0


def test_byte_pairs_match_the_library_and_decode(spark, docs, rows, nothing):
    import tiktoken

    tokens = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    rng = random.Random(1)
    parts = ["'", "'s", "'re", "ll", " ", "  ", "\n", "\t", "a", "the", "12", "?!", " ", "é", "中", "\x1c", "\u0085", "😀", "<|endoftext|>"]
    odd = [(i, "".join(rng.choices(parts, k=rng.randint(0, 25)))) for i in range(3000)]
    for frame, texts in ((docs, [r[:2] for r in rows]), (spark.createDataFrame(odd, "doc_id long, text string"), odd)):
        found = [(r["doc_id"], r["ids"], bytes(r["text"])) for r in decoded(encoded(frame, tokens), tokens).collect()]
        want = [(i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t in texts]
        assert sorted(found, key=str) == sorted(want, key=str)
    assert encoded(nothing, tokens).count() == 0


def test_addressable_ids_give_any_range():
    rng = np.random.default_rng(2)
    for ids in (rng.integers(0, 70000, 5000), rng.integers(0, 200, 700), np.zeros(0, int), np.array([2**32 - 1, 0, 256])):
        stored = AddressableIds.from_bytes(AddressableIds.encode(ids).to_bytes())
        assert len(stored) == len(ids) and stored.range(0, len(ids)).tolist() == ids.tolist()
        for start in rng.integers(0, max(len(ids), 1), 50).tolist() if len(ids) else []:
            assert stored[start] == ids[start]
            assert stored.range(start, start + 700).tolist() == ids[start : start + 700].tolist()


def test_token_files_hold_whole_texts_in_order(spark, rows, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = [r[:2] for r in rows if r[0] is not None][:-1] + [(900, "It's <|endoftext|> é I\x1cI İ 12ab")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    with open(path, encoding="utf-8") as file:
        write_token_files(docs, str(tmp_path / "tokens"), file.read(), 2)
    found = sorted((r["start"], r["id"], r["ids"]) for r in read_documents(spark, str(tmp_path / "tokens")).collect())
    start, every = 0, []
    for (at, name, ids), (i, text) in zip(found, sorted(rows, key=lambda r: r[0]), strict=True):
        assert (at, name, ids) == (start, i, library.encode(text or "", add_special_tokens=False).ids + [2])
        start += len(ids)
        every += ids
    asked = spark.createDataFrame([(p,) for p in (0, 17, start - 1, start, -1)], "position long")
    assert {tuple(r) for r in tokens_at(spark, str(tmp_path / "tokens"), asked).collect()} == {(p, every[p]) for p in (0, 17, start - 1)}


def test_reordered_benchmark_texts_are_found(spark, docs, nothing):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    words = item.split()
    texts = {
        1: f"before {item.upper()} after", 2: " ".join(["x", *words[6:], "and then", *words[:6]]),
        3: " ".join(words[:6]), 4: "tiny", 5: " ".join(words[::-1]), 6: None, 7: "a tiny text",
    }
    found = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, "tiny"), (3, None), (4, " ")], "item_id long, text string")
    assert {tuple(r) for r in benchmark_leaks(found, benchmark).collect()} == {(1, 1, 1.0), (2, 1, 1.0), (4, 2, 1.0), (7, 2, 1.0)}
    assert benchmark_leaks(nothing, benchmark).count() == benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def test_free_parts_of_overlapping_quotes_count(spark):
    words = [f"w{k}" for k in range(20)]
    quotes = " ".join(words[6:15] + ["x"] + words[:8] + ["y"] + words[15:])
    docs = spark.createDataFrame([(1, quotes)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    assert [tuple(r) for r in benchmark_leaks(docs, benchmark).collect()] == [(1, 7, 1.0)]


def test_conversations_come_back_from_packs(spark):
    # Made-up turns, some of which imitate the marks of the format.
    said = [("system", "Be brief."), ("user", r"<|end|>\| a|"), ("assistant", "<|assistant|>ok\\"), ("user", None), ("assistant", "second")]
    rows = [(c, t, *said[t]) for c in range(40) for t in range(1 + c % 5)] + [(99, 0, None, "no role"), (99, 0, None, "no role"), (None, 1, "user", "no id")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    packs = packed_conversations(frame)
    back = {r["conv_id"]: r for r in unpacked_conversations(packs).collect()}
    want = {}
    for c, t, role, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1])):
        want.setdefault(c, []).append((role or "", text or ""))
    assert {c: parse_turns(r["text"]) for c, r in back.items()} == want
    loss = lambda r: [unescape(r["text"][s["start"] : s["stop"]]) for s in r["loss"]]
    assert {c: loss(r) for c, r in back.items()} == {c: [t for role, t in turns if role == "assistant"] for c, turns in want.items()}
    assert unescape(escape(r"a\|<|b|>\\")) == r"a\|<|b|>\\"
    digest = {r["conv_id"]: r for r in conversation_digests(frame).collect()}[4]
    assert digest["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in want[4]).encode()).hexdigest()
    assert digest["loss_sha256"] == hashlib.sha256("<|assistant|>ok\\second".encode()).hexdigest()
    assert sum(len(r["text"]) for r in packs.collect()) < sum(len(r["text"]) for r in back.values())


def test_top_products_match_all_products(spark):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-900, 900, (400, 40))
    vectors[50:150] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame([*rows, (900, None), (None, rows[0][1]), (901, [1, 2])], "vec_id long, vector array<long>")
    found = {tuple(r) for r in top_products(frame.where("vec_id % 50 = 0"), frame, 7).collect()}
    want = set()
    for q in range(0, 400, 50):
        order = sorted((-int(vectors[q] @ vectors[i]), i) for i in range(400) if i != q)[:7]
        want |= {(q, n, i, -s) for n, (s, i) in enumerate(order, 1)}
    assert found == want


def test_held_out_toxic_texts_are_found(spark, nothing):
    rng = random.Random(9)
    words = ["".join(rng.choices("aeioumnrst", k=5)) for _ in range(300)]
    bad = ["grobble", "snarfle", "blimpet", "wuzzle"]  # stand-ins for insults
    rows, labels = [], []
    for i in range(900):
        toxic = i % 5 == 0
        text = rng.choices(words, k=60)
        if toxic:
            for word in rng.sample(bad, 3):
                text[rng.randrange(60)] = word
        rows.append((i, " ".join(text)))
        labels.append((i, None if i % 97 == 0 else int(toxic), int(toxic)))
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string")
    known = spark.createDataFrame(labels[:600], "doc_id long, mild int, severe int")
    models = toxicity_model(docs, known, ["mild", "severe"])
    found = {r["doc_id"]: r["probabilities"][1] >= 0.5 for r in toxicity_scores(docs, models).collect()}
    right = sum(found[i] == bool(severe) for i, _, severe in labels[600:])
    assert right >= 290 and not found[1000] and not found[1001]
    assert toxicity_scores(nothing, models).count() == 0
    assert toxicity_model(docs, known.limit(0), ["mild"])[0].predict(np.zeros(0, int), np.zeros(0, int), np.zeros((1, 0)))[0] < 0.01
