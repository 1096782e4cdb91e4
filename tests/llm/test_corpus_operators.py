"""Corpus operators on small made-up rows, against brute force, a round trip or held-out labels."""

import os
import random
import re
import textwrap
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from caskline.llm import byte_pairs, licence_digests, line_repeats, merkle_audit, near_copies, personal_data
from caskline.llm import outlier_rules, quality_votes, queries, source_mix, vector_trees

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies string, size string"


def _docs(spark, *rows):
    """Documents of (doc_id, text, source), with two extra columns named like results."""
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), "x", "y") for i, t, s in rows], SCHEMA)


def _prose(seed, words):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls in every column, empty and long texts, repeated rows."""
    long = _prose(1, 30_000)
    return _docs(spark, (1, None, None), (2, "", "a"), (3, " \n\t", "a"), (None, "no id", "b"), (4, long, None),
                 (4, long, None), (5, "x" * 100_000, "b"), (6, "one\ntwo", "b"))


def test_byte_pairs_agree_with_the_library(spark, odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY)
    with open(path, "rb") as f:
        ranks = byte_pairs.parse_ranks(f.read())
    theirs = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ours, draw = byte_pairs.ByteCoder(ranks), random.Random(3)
    for _ in range(500):
        text = "".join(draw.choices("aab c\n\t é12'sthe  ing\x1c\x85日本🎉", k=draw.randint(0, 80)))
        [ids] = ours.encode([text])
        assert np.frombuffer(ids, "<u4").tolist() == theirs.encode_ordinary(text) and ours.decode(ids) == text.encode()
    parts, byte_pairs.PART = byte_pairs.PART, 64
    try:        # long texts are worked through in parts, and long pre-tokens in typed arrays
        for text in ("word  \n\n two\t'll " * 40, "no-space" * 3_000, "a" * 10_001, "abab" * 999 + "b", " " * 500 + "x" + " " * 500, "a b\u3000c \x1c d" * 50):
            [ids] = ours.encode([text])
            assert np.frombuffer(ids, "<u4").tolist() == theirs.encode_ordinary(text) and ours.decode(ids) == text.encode()
    finally:
        byte_pairs.PART = parts
    coder = byte_pairs.BytePairs(spark, path)
    coded = coder.encode(odd_docs, ids="copies", decoded="back")        # "copies" is there already
    assert coded.columns == [c for c in odd_docs.columns if c != "copies"] + ["copies", "back"]
    assert coded.count() == odd_docs.count() and coder.encode(odd_docs.limit(0)).count() == 0
    again = coder.decode(coded, "copies", "again")
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    assert again.where((F.col("back") != text) | (F.col("again") != text)).count() == 0


def test_byte_pairs_work_on_few_megabytes_at_a_time():
    batch = pa.record_batch({"text": ["made up " * 1_000] * 2_500})
    parts = list(byte_pairs._small_batches(batch, "text"))
    assert sum(part.num_rows for part in parts) == batch.num_rows and max(part["text"].nbytes for part in parts) < 5 << 20


def test_personal_data_agrees_with_plain_patterns():
    """Made-up strings of digits and signs."""
    anchors, draw = personal_data._anchors(), random.Random(5)
    for _ in range(20_000):
        text = "".join(draw.choices("1200345..  --+@@ab()x", k=draw.randint(0, 60)))
        want = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        want += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text)
                 if all(int(x) <= 255 for x in m[0].split("."))]
        want += [("card", *m.span()) for m in re.finditer(r"[0-9]([ -]?[0-9])+", text)
                 if 13 <= len(d := re.sub("[^0-9]", "", m[0])) <= 19 and personal_data.luhn_valid(d)]
        want += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text)
                 if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
        assert [s for s in personal_data.find_spans(text, anchors) if s[0] in personal_data.KINDS[:4]] == want
    assert personal_data.luhn_valid("4111111111111111") and not personal_data.luhn_valid("4111111111111112")
    for text, value in (('a token = "9f86d081884c7d65" b', "9f86d081884c7d65"), ("DB_PASSWORD: 'hunter2hunter2'", "hunter2hunter2"),
                        ("api_key=abcdefgh12345678", "abcdefgh12345678"), ("secret: something-without-digits", None), ("tokens: 12 and more", None)):
        found = [text[a:b] for kind, a, b in personal_data.find_spans(text, anchors) if kind == "secret"]       # made-up credentials
        assert found == ([value] if value else [])
    assert not personal_data.find_spans("token=" * 100_000, anchors)
    text = "IBAN: DE89 3704 0044 0532 0130 00"      # the published example number
    assert personal_data.find_spans(text, anchors)[0] == ("account", 6, len(text))


def _compare_with_plain_counting(spark):
    """Made-up texts of few different lines, some repeated within a text."""
    draw = random.Random(8)
    lines = [_prose(i, 12) for i in range(60)] + ["short", ""]
    texts = {i: "\n".join(draw.choices(lines, k=draw.randint(0, 4)) + [_prose(1000 + i, 12)]) for i in range(400)}
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in text.split("\n"):
            holders[line].add(i)
    gone = {line: max(ids) for line, ids in holders.items() if len(line) >= 40 and len(ids) >= 5}
    want = {i: "\n".join(line for line in text.split("\n") if gone.get(line, i) == i) for i, text in texts.items()}
    for bits in (None, 1 << 10):        # a filter far too small changes nothing
        got = line_repeats.drop_repeated_lines(_docs(spark, *((i, text, "a") for i, text in texts.items())), bits=bits)
        assert {r.doc_id: r.text for r in got.collect()} == want


def test_repeated_lines_keep_one_owner(spark, odd_docs):
    line = "A line that is long enough to be compared with others"
    docs = _docs(spark, *((i, f"own {i}\n  {line.upper() if i % 2 else line}\t", "a") for i in range(6)), (9, None, "a"))
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in line_repeats.drop_repeated_lines(docs, bits=1 << 12).collect()}
    assert got[5] == (f"own 5\n  {line.upper()}\t", 2, 0) and got[9] == (None, 1, 0)
    assert all(got[i] == (f"own {i}", 2, 1) for i in range(5))
    assert line_repeats.drop_repeated_lines(odd_docs).count() == odd_docs.count()
    _compare_with_plain_counting(spark)
    assert line_repeats.drop_repeated_lines(odd_docs.limit(0)).count() == 0


def test_mix_meets_its_targets(spark, odd_docs):
    docs = _docs(spark, *((i, _prose(i, 10 + i % 50), f"s{i % 4}") for i in range(800)))
    mixed = source_mix.mix_sources(docs).toPandas()
    assert mixed.copies.between(0, 2).all() and len(mixed) == 800
    by = mixed.assign(taken=mixed.copies * mixed["size"]).groupby("source").agg(
        taken=("taken", "sum"), target=("target", "first"), size=("source_size", "first"))
    assert abs(by.target.sum() - 1.5 * by["size"].sum()) < 1 and (by.target <= 2 * by["size"]).all()
    assert ((by.taken - by.target).abs() <= 60).all()
    mixed_sizes = _docs(spark, *((i, _prose(i, 6 if i // 4 % 2 else 300), f"s{i % 4}") for i in range(800)))
    longer = source_mix.mix_sources(mixed_sizes, preference=source_mix.by_length(source_mix.count_words("text"))).toPandas()
    partly = longer[longer.source == "s1"]
    assert partly[partly["size"] == 300].copies.mean() > partly[partly["size"] == 6].copies.mean() + 0.1
    favoured = source_mix.mix_sources(docs, preference=F.when(F.col("doc_id") < 400, 20.0).otherwise(1.0)).toPandas()
    odd = favoured[favoured.source == "s1"]
    assert odd[odd.doc_id < 400].copies.mean() > odd[odd.doc_id >= 400].copies.mean()
    assert source_mix.mix_sources(odd_docs).count() == odd_docs.count()
    assert source_mix.mix_sources(odd_docs.limit(0)).count() == 0


def test_audit_finds_the_damaged_records(spark):
    pages = spark.range(3000).select(F.col("id").alias("page_id"), F.lit(None).cast("string").alias("url"),
                                     F.repeat(F.lit("é"), (F.col("id") % 90).cast("int")).alias("html"))
    kept = merkle_audit.archive_index(pages).cache()
    replica = kept.where("page_id != 7").withColumn("digest", F.when(F.col("page_id") == 2500, "flipped").otherwise(F.col("digest")))
    found = merkle_audit.damaged_records(kept, replica).join(kept, ["archive", "offset"]).collect()
    assert {(r.page_id, r.status) for r in found} == {(7, "missing"), (2500, "changed")}
    assert merkle_audit.damaged_records(kept, kept).count() == 0


def test_outlier_rules_reject_symbols_and_repeats(spark, odd_docs):
    rows = [(i, _prose(i, 80), "a") for i in range(300)]
    rows += [(900, _prose(900, 80).replace(" ", "### "), "a"), (901, " ".join(["again and again"] * 40), "a")]
    path = source_mix.new_workspace(spark, "t-rules")
    outlier_rules.with_statistics(_docs(spark, *rows)).write.parquet(path)
    judged = {r.doc_id: r for r in outlier_rules.judge(spark.read.parquet(path)).collect()}
    assert not judged[900].kept and not judged[900].base_failed and judged[901].base_failed
    assert all(judged[i].kept for i in range(300))
    odd = outlier_rules.judge(outlier_rules.with_statistics(odd_docs)).collect()
    assert len(odd) == odd_docs.count() and [r.kept for r in odd if r.doc_id == 4] == [True, True]
    few = [r for r in judged.values() if r.doc_id < 5]      # an estimate from few documents is held close to what is usual
    assert all(r.kept for r in outlier_rules.judge(spark.createDataFrame(few).drop("base_failed", "distance", "kept")).collect())


def test_quality_votes_on_held_out_labels(spark, tables):
    scored = queries.quality_votes(spark, tables).join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").where("held_out")
    right = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.9
    empty = quality_votes.trigram_profile(None)
    model = quality_votes.QualityVotes.fit(np.random.default_rng(1).random((30, quality_votes.BUCKETS), np.float32), np.ones(30))
    assert model.score(np.stack([empty]))[0] == 0


def test_quality_votes_without_labels(spark, odd_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for docs in (odd_docs, odd_docs.limit(0)):
        scored = docs.select(quality_votes.quality_score(spark, quality_votes.fit_quality(docs, labels), "text").alias("score"))
        assert scored.count() == docs.count() and {r.score for r in scored.collect()} <= {0.0}


def test_trees_find_what_brute_force_finds(spark):
    draw = np.random.default_rng(2)
    vectors = np.round(draw.normal(size=(600, 8)), 2)
    vectors[100:300] = vectors[100]     # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [None] * 8), (1004, [1.0])]
    frame = spark.createDataFrame(rows, "id long, vector array<double>")
    got = defaultdict(list)
    for r in vector_trees.nearest_vectors(frame, frame.where("id % 50 = 0"), 5).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for q in range(0, 600, 50):
        cosines = np.round(units @ units[q], 12)
        assert got[q] == [i for i in np.lexsort((np.arange(600), -cosines)) if i != q][:5]
    assert set(got) == set(range(0, 600, 50))


def test_near_copies_agree_with_brute_force(spark, tables, odd_docs):
    shingles = {}
    for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").where("doc_id < 400").collect():
        words = (r.text or "").lower().split()
        shingles[r.doc_id] = Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))
    root = {i: i for i in shingles}
    for a in sorted(shingles):
        for b in (b for b in shingles if b > a and shingles[a].keys() & shingles[b].keys()):
            common = (shingles[a] & shingles[b]).total()
            if common >= 0.8 * (shingles[a].total() + shingles[b].total() - common):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("doc_id < 400")
    assert dict(near_copies.copy_classes(docs).collect()) == root
    odd = near_copies.copy_classes(odd_docs).collect()
    assert len(odd) == odd_docs.count() and {r.class_id for r in odd if r.doc_id in (1, 2, 3)} == {1}


def test_one_pair_joins_two_families(spark):
    """Made-up families; of the 3,600 pairs between them only the two originals are near copies."""
    first, draw = _prose(12, 200).split(), random.Random(11)
    second, texts = first[:90] + _prose(13, 13).split() + first[103:], []
    for original in (first, second):
        for at in draw.sample([*range(5, 80), *range(115, 195)], 59):
            texts.append(original[:at] + [f"new{len(texts)}"] + original[at + 1:])
        texts.append(original)
    docs = _docs(spark, *((i, " ".join(words), "a") for i, words in enumerate(texts)))
    assert {r.class_id for r in near_copies.copy_classes(docs).collect()} == {0}


def test_texts_without_candidates_leave_no_shingles(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(near_copies, "new_workspace", lambda spark, label: str(tmp_path / label))
    texts = [_prose(seed, 5_000) for seed in range(100, 120)]
    docs = _docs(spark, *((i, text, "a") for i, text in enumerate([*texts, texts[0] + " more"])))
    assert {r.doc_id: r.class_id for r in near_copies.copy_classes(docs).collect()} == {i: i % 20 for i in range(21)}
    stored = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    assert stored < sum(map(len, texts)) / 4


def test_licences_by_canonical_text(spark):
    text = "The MIT Licence (MIT)\nCopyright (c) 2001 Made Up\n" + licence_digests.KNOWN_LICENCES[0][1].upper().replace(",", " ,")
    docs = _docs(spark, (1, text, "a"), (2, "Some words.\n* licensed under the Apache Licence version 2.0", "a"), (3, None, "a"))
    found = licence_digests.find_licences(docs, licence_digests.known_digests(spark)).collect()
    assert {tuple(r) for r in found} == {(1, 0, "MIT"), (2, 2, "Apache-2.0")}


def test_licences_however_they_are_wrapped(spark):
    texts = [text for _, text in licence_digests.KNOWN_LICENCES]
    wrapped = [(i, "\n\n".join(textwrap.fill(part, width) for part in re.split(r"\n\s*\n", text)), "a")
               for i, text in enumerate(texts) for width in (70, 72, 76, 79, 80, 100, 118)]
    docs = _docs(spark, *wrapped, *((i, " ".join(text.split()), "a") for i, text in enumerate(texts)))
    found = licence_digests.find_licences(docs, licence_digests.known_digests(spark)).where("line = 0").groupBy("doc_id", "licence").count()
    assert {tuple(r) for r in found.collect()} == {(i, name, 8) for i, (name, _) in enumerate(licence_digests.KNOWN_LICENCES)}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "BSD-3-Clause", "CC0-1.0"} <= {r.licence for r in found.collect()}


def test_pipeline_round_trips(spark, odd_tables):
    out = corpus_pipeline.run(spark, odd_tables)
    assert out.where("NOT round_trip").count() == 0 and out.count() > 500


def test_pipeline_keeps_one_copy_and_the_callers_columns(spark):
    """Rows that repeat an id or have none are copies too; extra columns are named like results."""
    text, other = _prose(1, 60), _prose(2, 60)
    docs = _docs(spark, (1, text, "a"), (1, text, "a"), (None, text, "a"), (2, text, "b"), (1, other, "a"), (None, None, "a"))
    docs = docs.withColumn("kept", F.lit("mine")).withColumn("n_lines", F.lit("theirs")).withColumn("Target", F.lit(None).cast("int"))
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted(r.text or "" for r in kept) == sorted(["", text, other])
    for _, stage in corpus_pipeline.STAGES[:4]:
        out, none = stage(spark, docs, ""), stage(spark, docs.limit(0), "")
        assert out.schema.simpleString() == docs.schema.simpleString() and none.count() == 0
        assert {(r.size, r.copies, r.kept, r.n_lines) for r in out.collect()} == {("y", "x", "mine", "theirs")}
