import random
import time
import zlib

import numpy as np
import pytest
from corpus_rows import documents, no_documents, words

from basketnet.llm import chat, pages, quality, vectors

TURNS = "conv_id long, turn long, role string, text string, part string"


def test_snapshots_give_way_to_the_longest_conversation(spark):
    # Made-up turns: 1 and 2 are beginnings of 3, 4 equals 3, 5 differs in its last turn.
    said = ["hi", "hello", "how are you", "fine"]
    rows = []
    for conv, texts in ((1, said[:1]), (2, said[:3]), (3, said), (4, said), (5, said[:3] + ["bad"]), (6, [None, "<|im_end|>"])):
        rows += [(conv, t, "user" if t % 2 == 0 else "assistant", text, "p") for t, text in enumerate(texts)]
    rows.append(rows[0])
    rows.append((7, None, None, None, None))
    for part_turns in (2, 1000):
        got = chat.format_chats(spark.createDataFrame(rows, TURNS).repartition(3), part_turns).orderBy("conv_id", "part").collect()
        whole = {i: "".join(r["text"] for r in got if r["conv_id"] == i) for i in {r["conv_id"] for r in got}}
        assert set(whole) == {3, 5, 6, 7}
        assert {r["conv_id"]: (r["n_turns"], r["n_copies"]) for r in got} == {3: (4, 2), 5: (4, 1), 6: (2, 1), 7: (1, 1)}
        assert whole[3].startswith("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n")
        assert whole[6] == "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\n< |im_end|><|im_end|>\n"
    assert chat.format_chats(spark.createDataFrame([], TURNS)).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>Menu words</title><style>p{}</style><script>var t="</p> x";</script></head><body>
<nav><ul><li><a href="/a">Home page</a></li><li><a>News</a></li></ul></nav><div class="ad">Buy this now please</div>
<%s><h1>A  title</h1><p>First &amp; <b>bold</b>\n text with <a href="x>y">a link</a><p>Second<br>line &lt;p&gt; é
<aside>Not this</aside><div class="comments"><p>Nor this comment</p></div><p>Last</p></%s>
<footer>&copy; someone else</footer></body></html>"""
TEXT = "A title\nFirst & bold text with a link\nSecond line <p> é\nLast"


def test_main_text_of_pages(spark):
    sources = [PAGE % ("article", "article")] * 3 + [PAGE % ("div", "div"), None, "", "<nav>only menu</nav>", "<p>a < b", "plain"]
    rows = spark.createDataFrame([(i, "u", s, "x") for i, s in enumerate(sources)], "page_id long, url string, html string, text string")
    got = {r["page_id"]: r for r in pages.extract_pages(rows).collect()}
    assert [got[i]["text"] for i in range(len(sources))] == [TEXT] * 4 + ["", "", "", "a < b", "plain"]
    assert all(r["n_chars"] == len(r["text"]) for r in got.values())
    assert pages.extract_pages(rows.limit(0)).count() == 0


def test_marked_main_text_is_kept_whole():
    # Made-up pages.
    tags = "<div>" * 40 + "</div>" * 40
    article = f"<article><ul><li><a>first link</a></li><li>item</li></ul>{tags}<p>one &amp; two</p><pre>a\n b</pre></article>"
    comment = "<section class='comments'><article><p>a reader's long comment about all of this</p></article></section>"
    around = "<nav><p>many words of a long menu</p></nav>%s<div>many words that follow the article</div>"
    weights = {"word in a": -4.0, "word in li": -4.0, "word in p": 4.0}
    expected = "first link\nitem\none & two\na b"
    assert pages.extract(around % article, weights) == expected
    assert pages.extract(around % article + comment, weights) == expected
    assert pages.extract(around % article.replace("</article>", comment + "</article>"), weights) == expected
    assert pages.extract(around % "<main> </main>", weights) == "many words that follow the article"


def test_a_short_marked_teaser_does_not_hide_the_article(spark):
    # Made-up pages.
    text = "\n".join(" ".join(words(60, i)) for i in range(5))
    body = "".join(f"<p>{line}</p>" for line in text.split("\n"))
    teaser = f"<article><p>A short teaser</p></article><div>{body}</div>"
    rows = [(i, "u", PAGE % ("article", "article")) for i in range(3)] + [(3, "u", teaser)]
    for some in (rows, rows[3:]):
        table = spark.createDataFrame(some, "page_id long, url string, html string")
        got = {r["page_id"]: r["text"] for r in pages.extract_pages(table).collect()}
        assert got[3] == "A short teaser\n" + text
        assert all(got[i] == TEXT for i in got if i < 3)


def test_names_do_not_remove_the_main_text():
    # Made-up pages.
    weights = {"word in p": 4.0, "word in div": -4.0}
    text = " ".join(words(100, 1))
    advert = "<div class='ad'><p>buy this</p></div>"
    assert pages.extract(f"<body class='home has-sidebar'><p>{text}</p>{advert}</body>", weights) == text
    assert pages.extract(f"<main><article class='post category-social'><p>{text}</p></article></main>", weights) == text
    posts = [" ".join(words(300, i)) for i in range(3)]
    several = "".join(f"<div class='post category-social'><p>{post}</p></div>{advert}" for post in posts)
    assert pages.extract(several, weights) == "\n".join(posts)


@pytest.mark.parametrize(
    "page",
    [
        "<form action='/page'><nav>Menu</nav><h1>Title</h1><p>%s</p><footer>end</footer></form>",
        "<h1>Title</h1><svg width='1'/><p>%s</p>",
        "<h1>Title</h1><button-group>one</button-group><button>Buy</button><p>%s</p>",
        "<h1>Title</h1><p>%s</p><div class='post-comments'><p>" + "I agree with all of it. " * 80 + "</p></div>",
        "<h1>Title</h1><p><span class='ad'>buy this now</span>%s<span id=ads>and this</span></p>",
        "<div class='widget'><h1>Title</h1><p>%s</p></div>",
        "<h1>Title</h1><a href=\"x></a><p>%s</p><a title=\"<b>no</b>\"></a>",
    ],
)
def test_markup_neither_removes_nor_adds_text(page):
    # Made-up pages with forms around them, broken tags, adverts and comments.
    text = " ".join(words(120, 4))
    got = pages.extract(page % text, {"word in p": 4.0, "word in h1": 4.0, "word in div": -1.0})
    assert got.replace("one\n", "").replace("one ", "") == "Title\n" + text


@pytest.mark.parametrize("tag", ["<a href=\"x>", "<a <a", "<!", "<svg>", "<a b='\"", "<form><div>"])
def test_broken_markup_takes_linear_time(tag):
    pages.extract(tag * 500, {})
    times = []
    for n in (1_000, 8_000):
        start = time.process_time()
        pages.extract((tag + " word ") * n, {})
        times.append(time.process_time() - start)
    assert times[1] < 24 * times[0] + 0.5


def test_best_region_equals_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        scores = [rng.randint(-5, 5) for _ in range(rng.randrange(12))]
        first, last = pages.best_region(scores)
        best = max((sum(scores[a:b]) for a in range(len(scores)) for b in range(a, len(scores) + 1)), default=0)
        assert sum(scores[first:last]) == best


def brute_force_chain(model, features):
    """Marginals of one document by summing over all state sequences."""
    n = len(features)
    total, good = 0.0, np.zeros(n)
    for code in range(2**n):
        states = [code >> i & 1 for i in range(n)]
        score = sum(s * (f @ model.weights) for s, f in zip(states, features))
        weight = np.exp(score + sum(model.steps[a, b] for a, b in zip(states, states[1:])))
        total += weight
        good += weight * np.array(states)
    return good / total


def test_line_marginals_equal_brute_force():
    rng = np.random.default_rng(2)
    model = quality.Model(rng.normal(size=4), rng.normal(size=(2, 2)))
    per_doc = np.array([3, 1, 6, 2])
    features = rng.normal(size=(per_doc.sum(), 4))
    good, pairs = quality.good_lines(model, features, per_doc)
    ends = np.cumsum(per_doc)
    want = np.concatenate([brute_force_chain(model, features[e - n : e]) for e, n in zip(ends, per_doc)])
    assert np.allclose(good, want)
    assert np.isclose(pairs.sum(), (per_doc - 1).sum())


def test_quality_on_held_out_documents(spark):
    rows, labels = [], []
    for i in range(300):
        own = words(60, i)
        bad = i % 4 == 0
        text = "\n".join(" ".join(w + "###" * bad for w in own[k : k + 10]) for k in range(0, 60, 10))
        rows.append((i, text))
        labels.append((i, int(not bad)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame(labels + [(999, None)], "doc_id long, quality int")
    got = quality.score_documents(docs, labels).collect()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) for r in got)
    held = [r for r in got if r["held_out"]]
    assert len(held) > 60 and all(r["predicted"] == int(r["doc_id"] % 4 != 0) for r in held)
    odd = quality.score_documents(documents(spark), labels).collect()
    assert len(odd) == documents(spark).count() and all(0 <= r["score"] <= 1 for r in odd)
    assert quality.score_documents(no_documents(spark), labels).count() == 0
    assert {r["score"] for r in quality.score_documents(docs, labels.limit(0)).collect()} == {0.5}


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    data = np.concatenate([rng.normal(size=(150, 16)), centres.repeat(6, 0) + rng.normal(size=(240, 16)) * 0.22])
    data *= rng.uniform(0.1, 10, size=(len(data), 1))
    data = data.astype(np.float32)
    rows = [(i, v.tolist(), "l") for i, v in enumerate(data)]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0] * 3]
    rows += [(len(data) + i, v, "l") for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n_links string").repartition(3)
    units = data.astype(float) / np.linalg.norm(data.astype(float), axis=1)[:, None]
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, False)
    group = np.arange(len(data))
    for _ in range(len(data)):
        group = np.minimum(group, np.where(linked, group, len(data)).min(axis=1))
    got = {r["vec_id"]: r for r in vectors.near_duplicate_vectors(table).collect()}
    assert linked.sum() > 100 and len(got) == len(rows)
    for i in range(len(rows)):
        want = (i, linked[i].sum(), group[i]) if i < len(data) else (i, 0, i)
        assert tuple(got[i])[:3] == want and got[i]["kept"] == (want[2] == i)
    assert vectors.near_duplicate_vectors(table.limit(0)).count() == 0


def test_vectors_of_each_dimension_are_linked(spark):
    rng = np.random.default_rng(5)
    data = [v.tolist() for dims, n in ((16, 20), (8, 6), (1, 1)) for v in rng.normal(size=(n, dims))]
    table = spark.createDataFrame(list(enumerate(data + data[:-1])), "vec_id long, embedding array<double>")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vectors.near_duplicate_vectors(table).collect()}
    assert got == {i: (0, i) if i == 26 else (1, i % 27) for i in range(53)}


def test_vector_tiles_of_any_size_give_the_same_links(spark, monkeypatch):
    rng = np.random.default_rng(4)
    data = (rng.normal(size=(1, 8)) + rng.normal(size=(300, 8)) * 0.3).tolist()
    table = spark.createDataFrame(list(enumerate(data)), "vec_id long, embedding array<double>")
    whole = sorted(vectors.near_duplicate_vectors(table).collect())
    monkeypatch.setattr(vectors, "TILE", 40)
    assert sorted(vectors.near_duplicate_vectors(table).collect()) == whole
