"""Spelling groups, URL rules and the filter audit over small made-up rows, against brute-force versions."""

from __future__ import annotations

import itertools
import random
from collections import Counter

from barlake.llm import filter_audit, spelling_variants, url_filter


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else a[same:] == b[same + 1:])


def test_spelling_variants_equal_all_pairs(spark):
    rng = random.Random(5)
    stems = ["".join(rng.choices("abé", k=rng.randint(2, 11))) for _ in range(60)]
    words = []
    for _ in range(6000):
        word = rng.choice(stems[:rng.randint(1, 60)])
        at = rng.randrange(len(word))
        words.append(rng.choice([word, word, word[:at] + word[at + 1:], word[:at] + "b" + word[at:],
                                 word[:at] + "a" + word[at + 1:]]))
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        top = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = top if top and counts[top] >= 2 * counts[word] else None
    want = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        want[word] = (form[word], root, counts[word], len(near[word]), counts.get(form[word]))
    rows = spark.createDataFrame([(w,) for w in [*words, None, ""]], "word string").repartition(3)
    found = spelling_variants.spelling_variants(rows).collect()
    assert {r.word: tuple(r)[1:] for r in found} == want and len(found) == len(want)
    assert any(f and form[f] for f in form.values())  # some forms lead further
    assert spelling_variants.spelling_variants(rows.limit(0)).count() == 0


def test_document_words(spark):
    docs = spark.createDataFrame([(1, "Ä-Été, WORD's x1y", "z"), (2, None, "z"), (3, "", "z"), (None, "ß İ", "z")],
                                 "doc_id long, text string, word string")
    assert sorted((r.doc_id or 0, r.word) for r in spelling_variants.document_words(docs).collect()) == [
        (0, "ß"), (1, "s"), (1, "word"), (1, "x"), (1, "y"), (1, "Ä"), (1, "Été")]


def test_url_rules_equal_a_search(spark):
    rng = random.Random(6)
    hosts = ["net", "example.net", "a.example.net", "NET", "xnet", "example.com", "", "net.", "a..net", "net:80"]
    paths = ["", "/", "/en", "/en/", "/en/x", "/english/", "/en//x/", "/de/" + "x/" * 400]
    urls = [f"{rng.choice(['http://', '://', 'x', ''])}{host}{path}{rng.choice(['', '?q=/en/', '#/a', '?u=http://net/'])}"
            for host in hosts for path in paths for _ in range(2)]
    urls += [None, "", "http://", "http://net"]
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.net", "/en", "block"),
             ("example.net", None, "allow"), ("a.example.net", "/", "allow"), ("Example.com", "/en//x/y", "block"),
             ("com", "/en//x/", "block"), ("net", "/de/x/x/x", "allow"), ("xnet", "/", "block"), ("xnet", "/", "allow"),
             (None, "/", "block"), ("", "", "block")]

    def judge(url):
        after = (url or "").partition("://")[2]
        end = min((after.find(c) for c in "/?#" if c in after), default=len(after))
        host, rest = after[:end].lower(), after[end:]
        path = rest[:min((rest.find(c) for c in "?#" if c in rest), default=len(rest))]
        fitting = [(len(h) + len(p or ""), len(h), verdict, h.lower() + (p or "")) for h, p, verdict in rules
                   if h and f".{host}".endswith(f".{h.lower()}") and path.startswith(p or "")]
        best = max(fitting, default=(0, 0, "allow", None))
        return host, path, best[3], best[2]

    pages = spark.createDataFrame([(k // 2, url, "x") for k, url in enumerate(urls)],
                                  "page_id long, url string, host string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    want = sorted((k // 2, *judge(url)) for k, url in enumerate(urls))
    key = lambda row: tuple(x or "" if isinstance(x, (str, type(None))) else x for x in row)
    for limit in (1 << 20, 0):
        found = url_filter.judge_urls(pages, table, broadcast_bytes=limit).collect()
        assert sorted(map(tuple, found), key=key) == sorted(want, key=key)
    none = url_filter.judge_urls(pages, table.limit(0)).collect()
    assert len(none) == len(urls) and all(r.rule is None and r.verdict == "allow" for r in none)
    assert url_filter.judge_urls(pages.limit(0), table).count() == 0


def test_filter_audit_equals_every_order(spark):
    rng = random.Random(7)
    texts = ["", None, "a b " * 150, "AB " * 300, " ".join(f"w{k}" for k in range(250)), "x # y", "É\tß\n" * 101,
             " ".join(f"v{k}" for k in range(400)) + " 100%"]
    docs = [(k, rng.choice(texts), rng.choice(["s", "t", None, ""]), 1) for k in range(120)]
    docs += [docs[5], docs[5], (None, texts[4], "s", 1), (-1, texts[4], "t", 1), (-1, texts[4], "t", 1)]
    labels = [(k, rng.choice([0, 1, None]), rng.choice([0, 1])) for k in range(0, 120, 2)] + [(4, 1, 1), (None, 1, 1)]
    good = {k for k, q, _ in labels if q == 1 and k is not None}
    toxic = {k for k, _, t in labels if t == 1 and k is not None}

    def failed(doc, text):
        text = text or ""
        words = [w for w in text.replace("\t", " ").replace("\n", " ").split(" ") if w]
        return "".join(letter for letter, fails in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text), "D": any(c in "#$%&*|" for c in text),
            "E": doc is not None and any(d is not None and d < doc and (t or "") == text for d, t, *_ in docs)}.items() if fails)

    masks = [(part or "", failed(doc, text), doc) for doc, text, part, _ in docs]
    want = {}
    for part in {p for p, *_ in masks}:
        rows, total = {}, Counter()
        for order in map("".join, itertools.permutations("ABCDE")):
            left = [(m, d) for p, m, d in masks if p == part]
            everything = left
            for step, letter in enumerate(order, 1):
                gone = [(m, d) for m, d in left if letter in m]
                redundant = sum(letter in m for m, _ in everything) - len(gone)
                left = [(m, d) for m, d in left if letter not in m]
                total[letter] += len(gone)
                rows[order, step] = (len(left), len(gone), redundant, sum(m == letter for m, _ in everything),
                                     sum(d in good for _, d in gone), sum(d in toxic for _, d in gone))
        want |= {(part, order, step): (*row, total[order[step - 1]]) for (order, step), row in rows.items()}
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string, n long").repartition(4)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = filter_audit.audit_orders(filter_audit.mask_counts(frame, marks)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == want and len(found) == len(want) == 3 * 600
    assert filter_audit.audit_orders(filter_audit.mask_counts(frame.limit(0), marks.limit(0))).count() == 0
