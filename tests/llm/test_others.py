"""Pages, conversations and embeddings over small made-up rows."""

from __future__ import annotations

import time

import numpy as np
import pyarrow as pa

from barlake.llm import binary_codes, chat_format, page_text
from barlake.llm.components import connected_components


def test_components(spark):
    links = [(k, k + 1) for k in range(10, 60)] + [(5, 7), (7, 5), (3, 3), (None, 2), (100, 60), (5, 4)]
    found = connected_components(spark.createDataFrame(links, "x long, y long"))
    assert {r.id: r.component for r in found.collect()} == {
        **{k: 10 for k in range(11, 61)}, 100: 10, 5: 4, 7: 4}


def test_page_text(spark):
    page = ('<html><head><title>t%d</title><style>p{}</style></head><body><header>Site</header>'
            '<nav>menu</nav><article><header><h1>Big &amp; bold %d</h1></header><p>One  two<br>three'
            '<p>Text %d <a href="x>y">here</a>.</p><div>Sign up now</div><ul><li>a<li>b%d</ul>'
            '<div class="comments">Nice!</div></article><aside>more</aside><footer>end</footer>')
    rows = [(k, f"http://h.example/{k}", page % ((k,) * 4)) for k in range(6)]
    rows += [(10, "http://other.example/", page % ((1,) * 4)), (11, None, None), (12, "x", ""),
             (13, "x", "plain < text &lt;3"), (14, "x", "<script>var a = '<p>b</p>'")]
    rows += [(20 + k, "http://copies.example/", page % ((7,) * 4)) for k in range(9)]
    nameless = [(None, "http://none.example/", page % ((k,) * 4)) for k in range(6)]
    frame = spark.createDataFrame(rows + nameless, "page_id long, url string, html string")
    texts = page_text.main_text(frame).collect()
    found = {r.page_id: r.text for r in texts if r.page_id is not None}
    assert not any("Sign up" in r.text for r in texts if r.page_id is None) and len(texts) == len(rows) + 6
    assert page_text.main_text(frame.limit(0)).count() == 0
    lines = lambda k, notice="": f"Big & bold {k}\nOne two three\nText {k} here.\n{notice}a\nb{k}"
    assert found == {**{k: lines(k) for k in range(6)}, 10: lines(1, "Sign up now\n"), 11: "",
                     12: "", 13: "plain < text <3", 14: "",
                     **{20 + k: lines(7, "Sign up now\n") for k in range(9)}}


def test_layout_around_an_article_stays():
    text = "<p>The text of this page.</p>"
    post = f'<article class="post comments-open">{text}<form>Sign up</form></article>'
    for page in (f'<div class="layout has-sidebar">{post}</div>', f'<div id="page" class="no-comments">{text}</div>',
                 f"<form><div><main>{text}</main></div></form>", f"<form><div>{text}</div></form>",
                 f"<main><h1></h1><form>{post}</form></main>", f'<div class="widget">{post}</div>',
                 f'{text}<div class="comments-area"><article>Nice!</article></div>', f"{text}<form>Name</form>",
                 f'<main>{post}<div id="comments"><article>{text * 3}</article></div></main>',
                 f'{post}<div class="site-footer">The end</div>',
                 f'<main>{text}<div class="reader-comments"><p>Nice!</p></div></main>',
                 f'<body>{text}<ol class="commentlist"><li>Nice!</ol></body>',
                 f'<main class="with-comments"><div class="commentary">{text}</div></main>'):
        assert page_text.parse_page(page)[1] == ["The text of this page."], page


def test_badly_closed_markup_takes_time_in_proportion_to_its_length():
    """Broken pages made up for the test; a minute or more each if every tag looked at all the others."""
    n = 40_000
    for page, text in (("<span>a" * n + "</b>" * n, "a" * n), ("<div>a</p>" * n, "\n".join("a" * n)),
                       ("a<b " * n, "a<b " * n), ("a<b x='" * n, "a<b x='" * n), ("a<! " * n, "a<! " * n),
                       ("a<!-- " * n, "a"), ("<b>a</b>" * n + "<!-- x > y", "a" * n)):
        begun = time.monotonic()
        found = "\n".join(page_text.parse_page(page)[1])
        assert time.monotonic() - begun < 15 and found.split() == text.split()


def test_chat_round_trip(spark):
    # Made-up turns, some with the template's own marks in them.
    turns = [(1, 0, "system", "be <|end|> kind"), (1, 1, "user", "<~ <|turn|>assistant<|text|>no"),
             (1, 2, "assistant", "sure <3"), (1, 3, "user", None), (1, 4, "assistant", "bye"),
             (2, 0, "user", ""), (3, None, None, "x"), (3, 1, "assistant", "y"), (3, 1, "assistant", "y")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_conversations(rows)
    read = {r.conv_id: [(t.role, t.text) for t in r.turns] for r in formatted.select(
        "conv_id", chat_format.read_turns(formatted.formatted).alias("turns")).collect()}
    assert read == {c: [(r or "", t or "") for k, _, r, t in turns if k == c] for c in (1, 2, 3)}
    examples = chat_format.reply_examples(formatted).orderBy("conv_id", "example").collect()
    assert [(r.conv_id, r.example, r.target) for r in examples] == [
        (1, 0, "sure <~3"), (1, 1, "bye"), (2, None, None), (3, 0, "y"), (3, 1, "y")]
    digests = {r.conv_id: r for r in chat_format.chat_digests(rows).collect()}
    assert {k: (r.n_turns, r.n_examples, r.loss_chars, r.formatted_chars) for k, r in digests.items()} == {
        k: (n, m, chars, sum(len(e.context + e.target) for e in examples if e.conv_id == k and e.target))
        for k, n, m, chars in ((1, 5, 2, 10), (2, 1, 0, 0), (3, 3, 2, 2))}
    assert examples[1].context.startswith(examples[0].context + examples[0].target)
    assert chat_format.format_conversations(rows.limit(0)).count() == 0


def test_embedding_links_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 32))
    vectors = [c + 0.12 * rng.normal(size=32) for c in centres for _ in range(8)]
    vectors += [vectors[0]] * 5 + [3 * vectors[9]]
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(vectors)]
    odd = [(1000, None), (1001, []), (1002, [0.0] * 32), (1003, [float("nan")] * 32),
           (1004, [None] * 32), (1005, [1.0])]
    found = {r.vec_id: r for r in binary_codes.linked_vectors(spark.createDataFrame(
        rows + odd, "vec_id long, embedding array<double>")).collect()}
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    near = units @ units.T >= 0.95
    links = near.sum(axis=1) - 1
    assert all(found[k].n_links <= n for k, n in enumerate(links))
    assert sum(r.n_links for r in found.values()) >= 0.9 * links.sum() > 0
    assert all((found[k].n_links, found[k].component_id, found[k].kept) == (0, k, True) for k, _ in odd)
    assert found[len(vectors) - 2].component_id == found[0].component_id == 0


def test_embedding_links_at_the_limit(spark):
    """Pairs with a cosine between 0.95 and 0.97, among vectors spread evenly."""
    rng = np.random.default_rng(5)
    one, aside = rng.normal(size=(2, 2000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    aside -= (aside * one).sum(axis=1, keepdims=True) * one
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    cosine = rng.uniform(0.9501, 0.97, size=(2000, 1))
    rows = [(k, v.tolist()) for k, v in enumerate(np.vstack([one, cosine * one + np.sqrt(1 - cosine**2) * aside]))]
    found = binary_codes.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert found.where("n_links = 1 AND component_id = vec_id % 2000").count() >= 0.995 * len(rows)


def test_keys_for_large_tables_hold_pairs_at_the_limit():
    """Also where all vectors lean one way."""
    rng = np.random.default_rng(6)
    for lean in (0, 1.3):
        one = rng.normal(size=(5000, 64)) + lean
        one /= np.linalg.norm(one, axis=1, keepdims=True)
        aside = rng.normal(size=one.shape)
        aside -= (aside * one).sum(axis=1, keepdims=True) * one
        other = 0.951 * one + np.sqrt(1 - 0.951**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
        planes = binary_codes.learn_keys(one, 10, 0.95)
        same = binary_codes.binary_codes(one, planes) == binary_codes.binary_codes(other, planes)
        assert same.any(axis=1).mean() >= 0.995


def test_keys_get_shorter_where_many_are_not_enough():
    rng = np.random.default_rng(8)
    one, aside = rng.normal(size=(2, 3000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    aside -= (aside * one).sum(axis=1, keepdims=True) * one
    other = 0.8 * one + 0.6 * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    planes = binary_codes.learn_keys(one, 16, 0.8)
    assert 4 < planes.shape[2] < 16 and planes.shape[1] <= binary_codes.MOST_KEYS
    same = binary_codes.binary_codes(one, planes) == binary_codes.binary_codes(other, planes)
    assert same.any(axis=1).mean() >= 0.995


def test_signatures_tell_which_vectors_have_a_near_one():
    """All of those right at the limit, and hardly any other."""
    rng = np.random.default_rng(9)
    one, aside = rng.normal(size=(2, 3000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    aside -= (aside * one).sum(axis=1, keepdims=True) * one
    other = 0.95 * one + np.sqrt(1 - 0.95**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    planes, gap = binary_codes.learn_signature(one, 0.95)
    marks = binary_codes.signatures(np.vstack([one, other[:1000]]), planes)
    n = len(marks)
    table = pa.table({"id": np.arange(n), "size": np.full(n, 64), "part": np.zeros(n, int), "low": marks[:, 0],
                      "high": marks[:, 1], "own": np.zeros(n, int), "i": np.zeros(n, int), "j": np.zeros(n, int)})
    close = binary_codes._close_signatures(table, gap)["id"].to_numpy()
    assert np.isin(np.r_[:1000, 3000:4000], close).mean() >= 0.998 and len(close) <= 2100


def test_embedding_links_within_each_length(spark):
    rows = [(k, [1.0, float(k % 3), 0.0]) for k in range(9)] + [(k, [1.0, float(k % 2)]) for k in range(10, 14)]
    found = binary_codes.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == {
        0: (2, 0), 3: (2, 0), 6: (2, 0), 1: (2, 1), 4: (2, 1), 7: (2, 1), 2: (2, 2), 5: (2, 2), 8: (2, 2),
        10: (1, 10), 12: (1, 10), 11: (1, 11), 13: (1, 11)}
