import hashlib
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pyarrow as pa
from corpus_rows import documents, no_documents, sample_texts

from basketnet.llm import collocations, components, repetition, url_rules


def brute_force_collocations(rows, most, least):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            own = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(own)
            for n in range(1, 6):
                counts[lang].update(tuple(own[i : i + n]) for i in range(len(own) - n + 1))
    out = []
    for lang, count in counts.items():
        known = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {p[i : i + n] for p, a in known.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if a >= count[p[i : i + n]]}
        rows = []
        for p, a in known.items():
            if p not in inside:
                score, k = min((1000 * a * total[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(rows)[:most], 1):
            out.append((lang, rank, p.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


def test_collocations_equal_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)]
    rows = [("en" if i % 5 else None, t) for i, t in sample_texts().items()]
    for i in range(300):
        own = [vocabulary[min(int(rng.expovariate(0.15)), 59)] for _ in range(40)]
        own[7:10] = ["New", "york", "City"] if i % 3 else ["new", "york,", "times"]
        rows.append((["en", "de", None][i % 3], " ".join(own) + rng.choice(["", ".", "\n"])))
    table = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    # With a low first score the first prefixes settle some languages, with a high one all must be grown twice.
    for first, most, least in ((collocations.FIRST_SCORE, 2000, 8), (5_000, 20, 8)):
        monkeypatch.setattr(collocations, "FIRST_SCORE", first)
        got = sorted(tuple(r) for r in collocations.top_collocations(table, most, least).collect())
        want = brute_force_collocations(rows, most, least)
        assert got == want and len(got) > 20


def test_phrases_that_share_a_hash_are_counted_apart():
    phrases = ["a b", "c d", "a b", "e f", "c d", "a b"]
    for keys in ([1, 2, 1, 3, 2, 1], [1, 1, 1, 3, 1, 1]):
        rows = pa.table({"phrase": phrases, "key": keys})
        counted = collocations.tally(rows)
        assert dict(zip(counted["phrase"].to_pylist(), counted["n"].to_pylist(), strict=True)) == {"a b": 3, "c d": 2, "e f": 1}


def test_scores_beyond_64_bits_are_exact(spark):
    a, l, r, n = 9 * 10**11 + 7, 10**12 + 1, 10**12 + 3, 10**14 + 9
    phrases = spark.createDataFrame([("en", "x y", a)], "lang string, phrase string, n long")
    counts = spark.createDataFrame([("en", "x", l), ("en", "y", r), ("en", "x y", a)], phrases.schema)
    totals = spark.createDataFrame([("en", n)], "lang string, n long")
    assert collocations.scored(phrases, counts, totals).first()["score"] == 1000 * a * n // (l * r)


def test_no_collocations_in_empty_tables(spark):
    assert collocations.top_collocations(no_documents(spark)).count() == 0


def brute_force_runs(own):
    found = {}
    for period in range(1, len(own) // 4 + 1):
        start = 0
        while start + period < len(own):
            end = start
            while end + period < len(own) and own[end] == own[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def looped_texts():
    rng = random.Random(5)
    texts = {i: t for i, t in sample_texts().items() if i != 13}
    for i in range(200, 280):
        own = [f"w{rng.randrange(1 + i % 4)}" for _ in range(rng.randrange(120))]
        if own and i % 2:
            start, period = rng.randrange(len(own)), rng.randrange(1, 12)
            own = [w if k < start else own[min(start + (k - start) % period, k)] for k, w in enumerate(own)]
        texts[i] = " \n".join(own)
    return texts


def test_periodic_runs_equal_brute_force(spark, monkeypatch):
    texts = looped_texts()
    rows = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, runs string")
    want = {}
    for i, text in texts.items():
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = brute_force_runs(own)
        gone = {k for start, period, length in runs for k in range(start + period, start + length)}
        best = min(runs, key=lambda run: (-Fraction(run[2], run[1]), run[0], run[1]), default=None)
        best = (best[0], best[2], best[1], 1000 * best[2] // best[1]) if best else (None,) * 4
        lines = "".join(f"{start},{length},{period}\n" for start, period, length in runs)
        left = " ".join(w for k, w in enumerate(own) if k not in gone)
        want[i] = (i, len(runs), *best, *(hashlib.sha256(t.encode()).hexdigest() for t in (lines, left)))
    assert sum(row[1] > 0 for row in want.values()) > 20
    for batch in (repetition.BATCH, 2):
        monkeypatch.setattr(repetition, "BATCH", batch)
        assert {r["doc_id"]: tuple(r) for r in repetition.run_digests(rows.repartition(3)).collect()} == want
    assert repetition.run_digests(no_documents(spark)).count() == 0
    assert repetition.collapse_runs(documents(spark)).count() == len(sample_texts())


def test_components_equal_brute_force(spark):
    rng = random.Random(7)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    edges += [(1000, 1001 + i) for i in range(150)] + [(2000 + i, 2001 + i) for i in range(60)] + [(5, 5), (None, 3)]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for u, v in edges:
        if u is not None:
            low, high = sorted((root(u), root(v)))
            parent[high] = low
    got = components.connected_components(spark.createDataFrame(edges, "u long, v long")).collect()
    assert {r["node"]: r["component"] for r in got} == {x: root(x) for x in parent}
    assert components.connected_components(spark.createDataFrame([], "u long, v long")).count() == 0


def test_blocks_reach_aliases_but_not_allowed_pages(spark):
    # Made-up addresses and rules.
    rules = [("org", "/", "allow"), ("bad.com", "/", "block"), ("bad.com", "/good/", "allow"), ("bad.com", "/good/", "block")]
    canonical = '<LINK href="%s" rel=canonical>'
    pages = [
        (1, "http://www.BAD.com/x?y#z", None),
        (2, "https://mirror.net/x", canonical % "http://www.bad.com/x?y"),
        (3, "http://a.org/x", canonical % "//mirror.net/x"),
        (4, "http://notbad.com/a/b", '<meta http-equiv="refresh" content="0; url=c?a=1&amp;b=2">'),
        (5, "http://notbad.com/a/c?a=1&b=2", None),
        (6, "http://bad.com/good/x", ""),
        (7, "no address", canonical % "http://bad.com/"),
        (8, None, None),
        (8, None, None),
        (9, "http://short.net/1", ""),
    ]
    rules = spark.createDataFrame(rules, "host string, path string, verdict string")
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    moved = [("http://short.net/1", "http://short.net/2"), ("http://short.net/2", "http://notbad.com/a/b"), (None, "x")]
    moved = spark.createDataFrame(moved, "from_url string, to_url string")
    got = sorted(map(tuple, url_rules.judge_pages(pages, rules, moved).collect()), key=str)
    assert got == [
        (1, "www.bad.com", "/x", "bad.com/", "block"),
        (2, "mirror.net", "/x", None, "block"),
        (3, "a.org", "/x", "org/", "allow"),
        (4, "notbad.com", "/a/b", None, "allow"),
        (5, "notbad.com", "/a/c", None, "allow"),
        (6, "bad.com", "/good/x", "bad.com/good/", "allow"),
        (7, "", "", None, "allow"),
        (8, "", "", None, "allow"),
        (8, "", "", None, "allow"),
        (9, "short.net", "/1", None, "allow"),
    ]
    moved = moved.unionByName(spark.createDataFrame([("http://notbad.com/a/c?a=1&b=2", "http://bad.com/")], moved.schema))
    got = {r["page_id"]: r["verdict"] for r in url_rules.judge_pages(pages, rules, moved).collect()}
    assert [got[i] for i in (4, 5, 9)] == ["block"] * 3
    assert {r["verdict"] for r in url_rules.judge_pages(pages, rules.limit(0)).collect()} == {"allow"}
    assert url_rules.judge_pages(pages.limit(0), rules).count() == 0
