"""Text preparation over small made-up documents, against brute-force versions."""

from __future__ import annotations

import os
import random
from zlib import crc32

import numpy as np
import pytest

from barlake.llm import (best_fit_packing, decontaminate, order_minhash, quality, secret_scan,
                         token_store, toxicity)

SCHEMA = "doc_id long, text string, spans string, n long"
WORDS = [f"w{k}" for k in range(400)]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def edited(text: str, *places: int) -> str:
    words = text.split()
    for k in places:
        words[k] = "other"
    return " ".join(words)


@pytest.fixture(scope="module")
def tokenizer() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


@pytest.fixture(scope="module")
def documents(spark):
    """Odd rows: nulls, empty and long texts, repeated rows, columns named like internal ones."""
    base = prose(1, 300)
    rows = [(1, base), (2, base.upper()), (3, edited(base, 150)), (4, edited(base, *range(0, 300, 9))),
            (5, None), (6, ""), (7, " .,! "), (8, "hi"), (9, "hi"), (10, prose(2, 12_000)),
            (11, prose(3, 80)), (11, prose(3, 80)), (None, base), (12, "ß É é <|endoftext|> don't 12.5, x.")]
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates(documents, empty):
    found = order_minhash.near_duplicates(documents).collect()
    classes = {r.doc_id: r.class_id for r in found}
    assert len(found) == documents.count()
    assert classes == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8, 10: 10, 11: 11, 12: 12,
                       None: None}
    kept = order_minhash.keep_one_of_each(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 6, 7, 8, 10, 11, 12]
    alike = documents.where("doc_id IS NULL OR doc_id = 5")
    again = order_minhash.keep_one_of_each(alike.unionByName(alike)).collect()
    assert sorted(r.doc_id or 0 for r in again) == [0, 5, 5]  # texts without words are no copies
    assert order_minhash.near_duplicates(empty).count() == 0


def test_linked_groups_equal_all_pairs():
    """Chains of edits, where the ends of a chain are no duplicates of each other."""
    texts = []
    for family in range(6):
        text = prose(family + 50, 120 + family)
        for step in range(12):
            texts.append(text)
            text = edited(text, (step * 17) % 120)
    import pyarrow as pa
    words, counts = order_minhash.word_hashes(pa.array(texts))
    raw, sizes = order_minhash.shingle_hashes(words, counts)
    found = order_minhash.link_documents(order_minhash.label_repeats(raw, sizes), sizes)

    sets = [{tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)} for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if len(sets[a] & sets[b]) * 5 >= len(sets[a] | sets[b]) * 4:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    pairs = lambda g: {(a, b) for a in range(len(g)) for b in range(a) if g[a] == g[b]}
    assert pairs(list(found)) == pairs(group)
    assert len(set(group)) < len(texts)


def test_packing(documents, empty, tokenizer):
    from tokenizers import Tokenizer
    model = Tokenizer.from_file(tokenizer)
    rows = best_fit_packing.pack_documents(documents, tokenizer, capacity=512, with_ids=True).collect()
    texts = {}
    for r in documents.collect():
        texts.setdefault(r.doc_id, []).append(r.text or "")
    for doc, own in texts.items():
        want = np.array([*model.encode(own[0], add_special_tokens=False).ids, 1], "<u4").tobytes()
        pieces = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.piece)
        assert len(pieces) == len(own) * -(-len(want) // 2048)
        if len(own) == 1:
            assert b"".join(bytes(r.ids) for r in pieces) == want
        assert all(r.start == 512 * r.piece and crc32(r.ids) == r.ids_crc32 for r in pieces)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 512
    assert len(ends) <= -(-sum(r.length for r in rows) // 512) + 1
    assert best_fit_packing.pack_documents(empty, tokenizer).count() == 0


def test_token_ids_equal_the_tokenizer(tokenizer):
    """Random strings of many scripts, with letters that grow in lower case before marks."""
    import pyarrow as pa
    from tokenizers import Tokenizer
    from barlake.llm.token_ids import TextEncoder
    model = Tokenizer.from_file(tokenizer)
    rng = random.Random(8)
    signs = [*"aZİıßÅé.,;:!?'\"-\n\t  ", "ANKARA", "ÜNİVERSİTESİ,", "Ελλάς", "дом", "漢字", "한글", "नमस्ते", "🙂",
             "\u0301", "\u00a0", "\u200d", "12.5", "x\x01y", ". ", ", "]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 30))) for _ in range(4000)]
    ids, sizes = TextEncoder(tokenizer).encode(pa.array(texts), 1)
    ends = np.cumsum(sizes)
    for text, start, end in zip(texts, ends - sizes, ends):
        assert ids[start:end].tolist() == [*model.encode(text, add_special_tokens=False).ids, 1], text


def test_plan_places_every_rank_once():
    histogram = {k: n for k, n in zip((100, 61, 60, 40, 39, 7, 1), (3, 10, 5, 9, 4, 50, 33))}
    firsts, sequences, offsets = best_fit_packing.plan_slots(histogram, 100)
    taken = set()
    for length, n in histogram.items():
        for rank in range(n):
            at = np.searchsorted(firsts, best_fit_packing._slot_key(length, rank), "right") - 1
            sequence = sequences[at] + rank - (firsts[at] & best_fit_packing._RANK_MASK)
            cells = {(sequence, offsets[at] + k) for k in range(length)}
            assert not cells & taken and offsets[at] + length <= 100
            taken |= cells
    assert len({s for s, _ in taken}) == -(-len(taken) // 100)


def test_token_store(spark, documents, empty, tokenizer, scratch_dir):
    from tokenizers import Tokenizer
    model = Tokenizer.from_file(tokenizer)
    path = f"{scratch_dir}/store"
    token_store.write_store(documents, path, tokenizer)
    rows = token_store.read_store(spark, path).orderBy("start").collect()
    assert [r.id for r in rows] == [None, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 11, 12]
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    at = 0
    for r in rows:
        ids = np.array([*model.encode(texts[r.id], add_special_tokens=False).ids, 1], "<u4")
        assert bytes(r.ids) == ids.tobytes() and r.start == at
        at += len(ids)
    (one,) = token_store.read_document(spark, path, 3).collect()
    assert bytes(one.ids) == bytes(next(r.ids for r in rows if r.id == 3))
    token_store.write_store(empty, f"{scratch_dir}/none", tokenizer)
    assert token_store.read_store(spark, f"{scratch_dir}/none").count() == 0


def test_benchmark_passages(spark, documents, empty):
    passage = "Ten Words in a row that no other text has; exactly so"
    texts = {1: f"before {passage.upper()} after", 2: "ten words in a row that no other text", 3: None,
             4: "Short item, short ITEM", 5: passage, 6: "É item"}
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], SCHEMA)
    items = spark.createDataFrame([(7, passage), (8, "short item"), (9, ""), (None, "before"),
                                   (10, None), (11, "é item")], "item_id long, text string")
    rows = {r.doc_id: r for r in decontaminate.benchmark_hits(docs, items).collect()}
    assert {i: (r.n_words, r.n_hit, r["items"]) for i, r in rows.items()} == {
        1: (14, 12, ["7"]), 2: (9, 0, []), 3: (0, 0, []), 4: (4, 4, ["8"]), 5: (12, 12, ["7"]),
        6: (2, 0, [])}
    clean = decontaminate.remove_benchmark(docs, items)
    assert clean.columns == docs.columns
    assert {r.doc_id: r.text for r in clean.collect()} == {2: texts[2], 3: None, 6: texts[6]}
    long = spark.createDataFrame([(1, f"{prose(4, 40)}. {passage}! {prose(5, 40)}")], "doc_id long, text string")
    assert decontaminate.remove_benchmark(long, items).first().text == f"{prose(4, 40)}. ! {prose(5, 40)}"
    alike = [(i, t) for i in (None, 3) for t in (passage, prose(6, 14), prose(7, 14), f"{prose(4, 40)}. {passage}")]
    clean = decontaminate.remove_benchmark(spark.createDataFrame(alike, "doc_id long, text string"), items)
    assert sorted((r.doc_id or 0, r.text) for r in clean.collect()) == sorted(
        (i, t) for i in (0, 3) for t in (prose(6, 14), prose(7, 14), f"{prose(4, 40)}. "))
    assert decontaminate.benchmark_hits(empty, items).count() == 0
    assert decontaminate.benchmark_hits(documents, items.limit(0)).where("n_hit > 0").count() == 0


def test_benchmark_hits_equal_a_search(spark):
    """Random texts of few words: with the benchmark broadcast and shuffled, against a plain search."""
    import hashlib
    rng = random.Random(3)
    few = ["a", "B", "É", "é", "c4", "dd"]
    text = lambda n: "".join(w + rng.choice([" ", ", ", "\n"]) for w in rng.choices(few, k=n))
    items = {k: text(rng.choice([0, 1, 3, 9, 10, 11, 14])) for k in range(12)}
    texts = {k: text(rng.choice([0, 2, 12, 60, 300])) for k in range(60)}
    for k in range(0, 60, 3):
        texts[k] += items[rng.randrange(12)].upper().replace("É", "é") + text(4)
    fold = lambda t: [w.translate({c: c + 32 for c in range(65, 91)}) for w in t.replace(",", " ").split()]
    want = {}
    for doc, body in texts.items():
        words, hit, found = fold(body), set(), set()
        for item, other in items.items():
            other = fold(other)
            n = min(10, len(other))
            windows = {tuple(other[k:k + n]) for k in range(len(other) - n + 1)} if n else set()
            for at in range(len(words) - n + 1):
                if tuple(words[at:at + n]) in windows:
                    hit |= set(range(at, at + n))
                    found.add(str(item))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        want[doc] = (len(words), len(hit), len(found), digest, bool(hit))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    for limit in (1 << 20, 0):
        hits = decontaminate.benchmark_hits(docs, bench, broadcast_bytes=limit)
        assert {r[0]: tuple(r)[1:] for r in decontaminate.hit_digests(hits).collect()} == want


def test_secrets_equal_a_search(spark):
    """Random texts of parts of credentials, all made up, against plain pattern searches."""
    import hashlib
    import re
    rng = random.Random(4)
    bits = ["token", "Secret", "API_KEY", "apikey", ":", "=", " ", " ", "'", '"', "é", "AKIA", "A1B2C3D4E5F6G7", "0a1b2c3d" * 3,
            "deadbeef", "abc", "long.value", "\n", "🙂", "user=me2"]
    texts = {k: "".join(rng.choices(bits, k=rng.choice([0, 5, 40, 400]))) for k in range(80)}
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    want, clean = {}, {}
    for doc, text in texts.items():
        found = [("assign", m) for m in assign.finditer(text) if len(m[2]) >= 8]
        found += [("access", m) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        found += [("hex", m) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 32]
        found.sort(key=lambda x: (x[1].start(), ["assign", "access", "hex"].index(x[0])))
        spans = ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, m in found)
        want[doc] = (*(sum(k == kind for k, _ in found) for kind in ("assign", "access", "hex")),
                     hashlib.sha256(spans.encode()).hexdigest())
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    rows = secret_scan.span_digests(secret_scan.secret_spans(docs)).collect()
    assert {r[0]: tuple(r)[1:5] for r in rows} == want
    for doc, text in texts.items():
        out, at = [], 0
        spans = next(r.spans for r in rows if r.doc_id == doc)
        for start, end in (map(int, s.split(":")[1:]) for s in spans.split(",") if s):
            if start >= at:
                out += [text[at:start], "[secret]"]
            at = max(at, end)
        clean[doc] = "".join([*out, text[at:]])
    assert {r.doc_id: r.text for r in secret_scan.redact_secrets(docs).collect()} == clean


def test_secrets(spark, empty):
    # All credentials here are made up for the test.
    access, key = "AKIA" + "Q7" * 8, "aB3/" * 10
    texts = {
        1: f"é password = 'longenough' and {access}, token: short", 2: "0123456789abcdef" * 2,
        3: f"login: someone uses {key} at https://api.example.com/v1", 4: f"only {key} here", 5: None,
        6: f"login: someone {'x ' * 300} {key}", 7: "see https://example.com, user: me2",
        8: f"AWS_ACCESS_KEY_ID={access}\nAWS_SECRET_ACCESS_KEY={key}\n", 9: f"user=me2 token={key}"}
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], SCHEMA)
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.after]) for s in r.spans]
             for r in secret_scan.secret_spans(docs).collect()}
    assert found == {
        1: [("assign", "password = 'longenough"), ("access", access)], 2: [("hex", texts[2])],
        3: [("account", "login: someone"), ("key", key), ("endpoint", "https://api.example.com/v1")],
        4: [], 5: [], 6: [], 7: [], 8: [("access", access), ("key", key)],
        9: [("account", "user=me2"), ("assign", f"token={key}")]}
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs).collect()}
    assert clean[1] == "é [secret]' and [secret], token: short" and clean[2] == "[secret]"
    assert clean[8] == "AWS_ACCESS_KEY_ID=[secret]\nAWS_SECRET_ACCESS_KEY=[secret]\n"
    assert all(clean[k] == texts[k] for k in (4, 5, 6, 7))
    alike = spark.createDataFrame([(i, t) for i in (None, 3) for t in (f"x {access}", "y" * 30)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.text) for r in secret_scan.redact_secrets(alike).collect()) == [
        (0, "x [secret]"), (0, "y" * 30), (3, "x [secret]"), (3, "y" * 30)]
    assert secret_scan.secret_spans(empty).count() == 0


def test_toxicity_and_quality_on_held_out_rows(spark, empty):
    rng = random.Random(0)
    rows, labels = [], []
    for k in range(900):
        toxic, good = k % 5 == 0, k % 3 > 0
        words = rng.choices(WORDS, k=rng.randint(20, 90))
        if toxic:
            words[rng.randrange(len(words))] = "insultingword"  # stands for an insult
        text = " ".join(words) if good else " ### ".join(words)
        rows.append((k, text, f"site{k % 4}", "en"))
        labels.append((k, int(good), int(toxic)))
    rows += [(-1, None, None, None), (-2, "", "site1", None), (-3, "w1 " * 50_000, "site1", "en")]
    labels += [(-1, None, None), (-2, 1, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    model = toxicity.train(docs, marks)
    found = {r.doc_id: r for r in toxicity.score_documents(docs, model).collect()}
    rated = {r.doc_id: r for r in quality.score_quality(docs, marks).collect()}
    assert len(found) == len(rated) == len(rows)
    held = [r for r in labels[:900] if crc32(str(r[0]).encode()) % 5 == 0]
    assert sum(found[k].predicted == toxic for k, _, toxic in held) >= 0.95 * len(held)
    assert sum(rated[k].kept == good for k, good, _ in held) >= 0.95 * len(held)
    assert toxicity.remove_toxic(docs, model).count() == sum(1 - r.predicted for r in found.values())
    assert toxicity.score_documents(empty, toxicity.train(empty, marks)).count() == 0
