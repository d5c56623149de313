import hashlib
import itertools
import re

import pyarrow as pa
import pytest
from corpus_rows import documents, no_documents, sample_texts, words

from basketnet.llm import exact_dedup, near_dedup, passages


def test_exact_copies_follow_the_smallest_id(spark):
    norm = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in sample_texts().items()}
    got = {r["doc_id"]: r for r in exact_dedup.mark_duplicates(documents(spark), salts=2).collect()}
    assert got.keys() == norm.keys()
    for i, text in norm.items():
        same = [j for j, t in norm.items() if t == text]
        digest = hashlib.sha256(text.encode()).hexdigest()
        assert tuple(got[i]) == (i, min(same), len(same), i == min(same), digest)


def test_exact_dedup_keeps_columns_and_takes_empty_tables(spark):
    kept = exact_dedup.drop_duplicates(documents(spark))
    assert sorted(kept.columns) == sorted(documents(spark).columns)
    ids = {r["doc_id"] for r in kept.collect()}
    assert 0 in ids and not {1, 4, 8} & ids
    assert exact_dedup.mark_duplicates(no_documents(spark)).count() == 0


def brute_force_passages(texts):
    seen, out = set(), {}
    for i, text in sorted(texts.items()):
        own = (text or "").encode().split()
        gone = [False] * len(own)
        for start in range(len(own) - 19):
            window = tuple(own[start : start + 20])
            if window in seen:
                gone[start : start + 20] = [True] * 20
            seen.add(window)
        left = b" ".join(w for w, g in zip(own, gone) if not g)
        out[i] = (i, len(own), sum(gone), hashlib.sha256(left).hexdigest(), left.decode())
    return out


def test_repeated_passages_equal_brute_force(spark):
    want = brute_force_passages(sample_texts())
    assert want[10][2] == 60 and want[11][2] > 0
    got = {r["doc_id"]: tuple(r) for r in passages.remove_repeated_passages(documents(spark)).collect()}
    assert got == want


def test_repeated_passages_with_few_words_and_many_overlaps(spark):
    # Texts over two words repeat nearly every window somewhere.
    texts = {i: " ".join(words(60 + i, i, variety=2)) for i in range(40)} | {50: " ".join(["a", "b"] * 40)}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    got = {r["doc_id"]: tuple(r) for r in passages.remove_repeated_passages(rows).collect()}
    assert got == brute_force_passages(texts)


def test_a_row_logged_twice_is_not_its_own_repetition(spark):
    text = " ".join(words(50, 1))
    rows = spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")
    assert [r["n_removed"] for r in passages.remove_repeated_passages(rows).collect()] == [0, 0]
    assert passages.remove_repeated_passages(no_documents(spark)).count() == 0


def brute_force_classes(texts, weights):
    reader, bags, ids = near_dedup.Reader(), {}, list(texts)
    for chunk in near_dedup.text_chunks(pa.array([texts[i] for i in ids], pa.string())):
        owners, shingles, counts, _ = reader.bags(chunk)
        sizes = near_dedup.tf_idf(shingles, counts, weights)
        for k in range(len(chunk.offsets) - 1):
            bags[ids[chunk.first + k]] = dict(zip(shingles[owners == k].tolist(), sizes[owners == k].tolist()))
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    own = {i: (texts[i] or "").encode().split() for i in ids}
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set() for i, w in own.items()}
    for a, b in itertools.combinations(sorted(ids), 2):
        shared = sum(min(n, bags[b].get(s, 0)) for s, n in bags[a].items())
        total = sum(bags[a].values()) + sum(bags[b].values()) - shared
        linked = shared >= near_dedup.SIMILARITY * total
        # Without weights, four fifths in common are always enough and three quarters are needed.
        plain = len(sets[a] & sets[b]) / max(len(sets[a] | sets[b]), 1)
        assert linked if plain >= 0.8 else plain >= 0.75 or not linked or not sets[a]
        if linked:
            x, y = sorted((root(a), root(b)))
            parent[y] = x
    return {i: root(i) for i in ids}


def test_near_duplicates_equal_brute_force(spark):
    # Copies of one text with more and more words changed, some near others but not near the text.
    base = words(200, 9)
    texts = dict(sample_texts())
    for i in range(40):
        copy = list(base)
        for j in range(i % 8):
            copy[(i * 37 + j * 23) % 200] = f"x{i}-{j}"
        texts[1000 + i] = " ".join(copy)
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    want = brute_force_classes(texts, near_dedup.rarity(rows))
    got = {r["doc_id"]: r for r in near_dedup.near_duplicates(rows).collect()}
    assert {i: r["class_id"] for i, r in got.items()} == want
    assert got[7]["class_id"] == got[8]["class_id"] == 6
    assert all(r["kept"] == (i == want[i]) for i, r in got.items())
    assert all(r["class_size"] == list(want.values()).count(want[i]) for i, r in got.items())


@pytest.mark.parametrize("exact", [True, False])
def test_near_copies_of_a_widespread_text(spark, exact):
    # A third of the rows hold one text, as it is or with a word changed in each; some others have two words changed.
    base = words(100, 11)

    def changed(i, *places):
        return " ".join(f"x{i}" if k in places else w for k, w in enumerate(base))

    texts = {i: changed(i, *([] if exact else [i % 100])) for i in range(100)} | {0: " ".join(base)}
    texts |= {100 + i: changed(100 + i, 20 + i, 60 + i) for i in range(10)}
    texts |= {200 + i: " ".join(words(100, 200 + i)) for i in range(190)}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicates(rows).collect()}
    assert got == {i: 0 if i < 200 else i for i in texts}


def test_rarity_counts_each_text_once(spark):
    texts = [" ".join(words(50, i)) for i in range(20)]
    once = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    copies = spark.createDataFrame([(100 + i, texts[3].replace(" ", "\n")) for i in range(50)], once.schema)
    assert (near_dedup.rarity(once.unionByName(copies)) == near_dedup.rarity(once)).all()


@pytest.mark.parametrize("rows", [no_documents, lambda spark: documents(spark).where("doc_id in (0, 1)")])
def test_near_duplicates_without_words(spark, rows):
    assert {r["class_id"] for r in near_dedup.near_duplicates(rows(spark)).collect()} <= {0}


def test_a_large_group_of_near_copies_is_not_compared_pair_by_pair(spark):
    # Copies that differ so much from each other that only the pairs changed last are near.
    base = words(150, 12)
    texts = {}
    for i in range(200):
        copy = list(base)
        for j in range(6):
            copy[(i * 31 + j * 24) % 150] = f"x{i}-{j}"
        texts[2 * i] = " ".join(copy)
        if i % 20 == 0:
            texts[2 * i + 1] = " ".join(copy[:-1])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    weights = near_dedup.rarity(docs)
    members = near_dedup.shared_weight(docs, weights).withColumn("class", near_dedup.F.col("doc_id"))
    pairs = near_dedup.rare_pairs(members, docs, weights)
    linked = {tuple(sorted(r)) for r in near_dedup.similar(pairs, docs, weights).collect()}
    assert linked == {(2 * i, 2 * i + 1) for i in range(0, 200, 20)}
    assert pairs.count() < 50
    want = brute_force_classes(texts, weights)
    assert {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicates(docs).collect()} == want
