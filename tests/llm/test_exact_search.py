"""Phrase mining, threshold search and vector codes against brute force, on made-up rows."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from caskline.llm import phrases, threshold_search, vector_codes


def _counted(rows):
    """Per language: all words, and every phrase of up to three words."""
    total, counts = Counter(), {}
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for k in (1, 2, 3):
                counts.setdefault(lang, Counter()).update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    return total, counts


def _collocations(rows, top):
    out, (total, counts) = [], _counted(rows)
    for lang, count in counts.items():
        frequent = {phrase: a for phrase, a in count.items() if len(phrase) > 1 and a >= 10}
        ranked = []
        for phrase, a in frequent.items():
            if any(100 * b >= 50 * a for longer, b in frequent.items() if len(longer) > len(phrase) and phrase in (longer[:2], longer[1:])):
                continue
            score, _, left, right = min((10**6 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k, count[phrase[:k]], count[phrase[k:]])
                                        for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def test_collocations_agree_with_brute_force(spark, monkeypatch):
    draw = np.random.default_rng(4)
    words = ["New", "york", "is", "é", "a", "b", "of", "the", "x\x1cy", "..", ",", "\n", "\t", "!", "日本"]
    rows = [(" ".join(draw.choice(words, draw.integers(0, 40))), [None, "en", "", "und", "fr"][i % 5]) for i in range(400)]
    rows += [("San Francisco bay " * 2_000 + "san francisco", "en"), (None, "en"), ("", None), (" \t", "xx")] + [("same old text", "en")] * 30
    docs = spark.createDataFrame([(i, *row, "extra", 1) for i, row in enumerate(rows)],
                                 "doc_id int, text string, lang string, phrase string, n int").repartition(5)
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 2_000)
    for top in (2000, 3):
        assert sorted(tuple(r) for r in phrases.collocations(docs, top=top).collect()) == _collocations(rows, top)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_hash_ranges_do_not_change_the_phrases(spark, tables, monkeypatch):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    want = _collocations([tuple(r) for r in docs.select("text", "lang").collect()], 2000)
    monkeypatch.setattr(phrases, "RANGE_PHRASES", 20_000)
    monkeypatch.setattr(phrases, "FILTER_BITS", 1 << 18)        # far too small: more phrases are counted, none is lost
    assert sorted(tuple(r) for r in phrases.collocations(docs).collect()) == want


@pytest.fixture(scope="module")
def odd_vectors(spark):
    """Ties, repeated rows, clusters, and vectors that take no part."""
    draw = np.random.default_rng(2)
    vectors = np.round(draw.normal(size=(900, 8)) / 3 + draw.integers(-2, 3, (900, 1)), 2)
    vectors[100:350] = vectors[100]
    rows = [(i, v.tolist(), i % 3 or None, "mine") for i, v in enumerate(vectors)] + [(899, vectors[899].tolist(), 2, "mine")]
    rows += [(None, [1.0] * 8, 1, "x"), (1000, None, 1, "x"), (1001, [float("nan")] * 8, 1, "x"), (1002, [None] * 8, 1, "x"),
             (1003, [float("inf")] * 8, 1, "x"), (1020, [], 1, "x"), (1040, [1.0, 2.0], 1, "x"), (1041, [0.5, -0.1], 1, "x")]
    return spark.createDataFrame(rows, "id long, vector array<double>, label int, code string")


def _usable(frame, size):
    rows = [(r.id, r.vector) for r in frame.collect() if r.id is not None and r.vector is not None and len(r.vector) == size
            and all(x is not None and np.isfinite(x) for x in r.vector)]
    return np.array([r[0] for r in rows]), np.array([r[1] for r in rows])


@pytest.mark.parametrize("shard_rows", [8192, 50])
def test_largest_products_agree_with_brute_force(spark, odd_vectors, monkeypatch, shard_rows):
    monkeypatch.setattr(threshold_search, "SHARD_ROWS", shard_rows)
    got, want = threshold_search.largest_products(odd_vectors, odd_vectors.where("id % 20 = 0"), 7, 64), []
    for size in (2, 8):
        ids, vectors = _usable(odd_vectors, size)
        whole = np.floor(64 * vectors).astype(int)
        for query in ids[ids % 20 == 0].tolist():
            scores = whole @ whole[ids.tolist().index(query)]
            best = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:7]
            want += [(query, rank, int(ids[i]), int(scores[i])) for rank, i in enumerate(best, 1)]
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)
    assert threshold_search.largest_products(odd_vectors.limit(0), odd_vectors, 7, 64).count() == 0


def test_lists_collect_only_what_the_cutoff_leaves(spark, tables):
    """Few rows need their whole score."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    ids, values = _usable(vectors, 64)
    whole = np.floor(64 * values)
    scores = whole[::20] @ whole.T
    cutoff = np.sort(scores, axis=1)[:, -21]
    halves = [whole[::20, :32] @ whole[:, :32].T, whole[::20, 32:] @ whole[:, 32:].T]
    collected = np.maximum(*halves) * 2 >= cutoff[:, None]
    assert (collected | (scores < cutoff[:, None])).all() and collected.mean() < 0.5


@pytest.mark.parametrize("shard_rows", [4096, 70])
def test_codes_agree_with_brute_force(odd_vectors, monkeypatch, shard_rows):
    monkeypatch.setattr(vector_codes, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(vector_codes, "LEAF_ROWS", 8)
    ids, vectors = _usable(odd_vectors, 8)
    whole = np.floor(4096 * vectors).astype(int)
    books = [whole[np.argsort(ids, kind="stable")[:16], k:k + 2].copy() for k in range(0, 8, 2)]
    for step in range(7):
        far = [((whole[:, 2 * k:2 * k + 2][:, None] - book) ** 2).sum(axis=2) for k, book in enumerate(books)]
        owner = [x.argmin(axis=1) for x in far]
        for k, book in enumerate(books if step < 6 else []):
            for entry in set(owner[k].tolist()):
                held = whole[owner[k] == entry, 2 * k:2 * k + 2]
                book[entry] = held.sum(axis=0) // len(held)
    codes, found = vector_codes.compress_vectors(odd_vectors, 4096, parts=4)
    assert all((a == b).all() for a, b in zip(found, books, strict=True)) and codes.columns == ["id", "label", "code", "error"]
    want = zip(ids.tolist(), (bytes(x).hex() for x in zip(*(o.tolist() for o in owner))), sum(x.min(axis=1) for x in far).tolist())
    assert sorted((r.id, r.code, r.error) for r in codes.collect()) == sorted(want)
    none, books = vector_codes.compress_vectors(odd_vectors.limit(0), 4096)
    assert none.count() == 0 and not books and none.columns == codes.columns


def test_balls_hold_their_points():
    draw = np.random.default_rng(6)
    points = np.concatenate([draw.integers(-9, 9, (300, 3)), np.full((200, 3), 5), draw.integers(10**6, 10**7, (40, 3))])
    tree = vector_codes.AnchorTree.grow(points)
    assert sorted(tree.order.tolist()) == list(range(len(points))) and len(tree.balls) > 3
    for (start, end, left, right, *total), radius in zip(tree.balls.tolist(), tree.radii, strict=True):
        held = points[tree.order[start:end]]
        assert held.sum(axis=0).tolist() == total
        assert np.sqrt(((held - held.mean(axis=0)) ** 2).sum(axis=1)).max() <= radius * (1 + 1e-9) + 1e-9
        assert left < 0 or tree.balls[left][1] - tree.balls[left][0] + tree.balls[right][1] - tree.balls[right][0] == end - start
