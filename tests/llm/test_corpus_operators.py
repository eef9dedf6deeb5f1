"""The corpus operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from tidemark.llm import (byte_pairs, components, corpus, language, match_prints, mixing, near_copies, passages,
                          repetition, site_quality, suffix_sort, toxicity, web_archive)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string"


def words(n: int, seed: int, vocabulary: int = 400) -> str:
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Odd, equal, similar and ordinary texts."""
    base = words(200, 1)
    return [None, "", "  \n\t ", "one", "a b c", "é ß 漢字 \U0001f600", base, base, base.replace("w7 ", "changed ", 1),
            base[:600] + words(30, 2), words(150, 3), "ab " * 300, "x" * 700, "\n".join(["same line here"] * 20),
            words(3000, 4), "Ünï " + words(40, 5) + "\r\n\r\n", words(40, 5)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, None if i % 5 == 0 else f"s{i % 2}", len(t or ""), "clash")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_repetition_counts(docs, texts):
    got = {r.doc_id: r for r in docs.select("doc_id", repetition.repetition(F.col("text")).alias("c")).collect()}
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        grams = [tuple(found[k:k + 5]) for k in range(len(found) - 4)]
        often = collections.Counter(grams)
        inside = {k + j for k, g in enumerate(grams) if often[g] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        c = got[i].c
        assert (c.n_words, c.word_chars, c.n_repeat_words, c.n_dup_lines) == (
            len(found), sum(map(len, found)), len(inside), len(lines) - len(set(lines))), i
        assert c.n_symbols == sum(ch in "#*$%&|<>" for ch in text or "")


def test_encoding_equals_the_tokenizer_library(spark, docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY)
    ranks = {t: i for i, t in enumerate(byte_pairs.Vocabulary.load(path).tokens) if t}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(3)
    odd = ["".join(pick.choice("ab's \n\t 　\u0085\u001f½Ⅷ٣é漢\U0001f600́_-") for _ in range(400))
           for _ in range(20)] + ["it's they'll 's <|endoftext|>"]
    more = spark.createDataFrame([(100 + i, t, None, None, 0, "") for i, t in enumerate(odd)], DOCS)
    every = dict(enumerate(texts)) | {100 + i: t for i, t in enumerate(odd)}
    rows = byte_pairs.decode(byte_pairs.encode(docs.union(more), path), path).collect()
    assert len(rows) == len(every)
    for r in rows:
        text = every[r.doc_id] or ""
        assert np.frombuffer(r.token_ids, "<u4").tolist() == library.encode_ordinary(text), repr(text[:50])
        assert bytes(r.decoded).decode() == text
        assert regex.findall(pattern, text) is not None and r.size in ("clash", "")


def test_suffix_sort_finds_every_repeat():
    pick = random.Random(9)
    base = bytes(pick.randrange(1, 4) for _ in range(500))
    pieces = [base[a:a + pick.randrange(5, 260)] + b"\0" for a in (pick.randrange(400) for _ in range(30))]
    codes = np.frombuffer(b"".join([*pieces, b"\1" * 230 + b"\0", b"\1\2" * 120 + b"\0"]), np.uint8)
    data, seen, want = codes.tobytes(), set(), []
    for i in range(len(data) - 99):
        if 0 not in data[i:i + 100]:
            if data[i:i + 100] in seen:
                want.append(i)
            seen.add(data[i:i + 100])
    assert want and suffix_sort.repeats(codes).tolist() == want


def test_repeated_passages_byte_by_byte(docs, texts):
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(data[k:k + 100])
        runs = len(re.findall(rb"\x01+", bytes(gone)))
        want[i] = (bytes(b for b, g in zip(data, gone) if not g), sum(gone), runs)
    got = {r.doc_id: (bytes(r["__cut"].kept), r["__cut"].n_removed, r["__cut"].n_spans)
           for r in passages.without_repeats(docs).collect()}
    assert got == want
    stay = {r.doc_id: r.text for r in passages.keep_first_passages(docs).collect()}
    assert 7 not in stay and stay[6] == texts[6] and stay[0] is None


def test_phrase_in_many_surroundings_is_sorted_in_bounded_shards(spark, monkeypatch):
    monkeypatch.setattr(passages, "SHARD_BYTES", 4000)
    phrase, passage = words(20, 1, 10_000)[:90], words(40, 2, 10_000)[:130]
    rows = [(i, f"{words(30, 100 + i, 10_000)}{phrase}{passage[:i % 2 * 130]}{words(30, 500 + i, 10_000)}é")
            for i in range(120)]
    sort, largest = passages._sort_shard, spark.sparkContext.accumulator(0)

    def bounded(batches):
        batches = list(batches)
        if sum(len(p.as_py()) for b in batches for p in b.column("piece")) > 12_000:
            largest.add(1)
        return sort(iter(batches))

    monkeypatch.setattr(passages, "_sort_shard", bounded)
    got = {r.doc_id: r["__cut"].n_removed for r in passages.without_repeats(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    seen, want = set(), {}
    for i, text in rows:
        data = text.encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(data[k:k + 100])
        want[i] = sum(gone)
    assert got == want and want[3] >= 190 and largest.value == 0


def test_rows_that_repeat_a_document_keep_its_first_passages(spark):
    shared = words(40, 1, 10_000)
    first, second = f"{words(30, 2, 10_000)} {shared} {words(30, 3, 10_000)}", f"{words(30, 4, 10_000)} {shared} end"
    docs = spark.createDataFrame([(1, first), (1, first), (2, second), (2, second)], "doc_id long, text string")
    got = [(r.doc_id, r.text) for r in passages.keep_first_passages(docs).orderBy("doc_id").collect()]
    assert got[:2] == [(1, first)] * 2 and got[2] == got[3] and shared not in got[2][1]


def test_near_copy_classes_against_all_pairs(docs, texts):
    def bag(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        return collections.Counter(tuple(found[k:k + 5]) for k in range(max(len(found) - 4, 1))) if found else None

    bags = [bag(t) for t in texts]
    group = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            equal = (texts[a] or "") == (texts[b] or "")
            close = bags[a] and bags[b] and (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total()
            if equal or close:
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    assert {r.doc_id: r.class_id for r in near_copies.classes(docs).collect()} == dict(enumerate(group))
    kept = near_copies.keep_one(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(group)


def test_one_row_stays_of_every_class_whatever_its_ids(spark):
    a, b, c, d = (words(60, i, 5000) for i in range(4))
    rows = [(1, a), (1, b), (2, b), (None, c), (None, d), (None, d), (3, a), (3, a)]
    kept = near_copies.keep_one(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text, r.doc_id or 0) for r in kept) == sorted([(a, 1), (b, 1), (c, 0), (d, 0)])


@pytest.mark.parametrize("small", [0, 100])
def test_near_copies_among_pages_of_one_template(spark, monkeypatch, small):
    monkeypatch.setattr(near_copies, "SMALL_BUCKET", small, raising=False)
    # Two pages are 83 % alike, by their template only; the others lack a part of it, each another one.
    template = words(182, 1, 5000).split()
    cuts = [2 * i % 150 for i in range(80)]
    rows = [(i, " ".join([*template[:c], words(50, 100 + i, 5000), *template[c + 32:]])) for i, c in enumerate(cuts)]
    rows += [(i, " ".join([*template, words(18, 322 + i, 5000)])) for i in (80, 81)]
    found = near_copies.classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: min(i, 80) for i, _ in rows}


def test_copies_of_one_original_are_compared_with_it_not_with_each_other(spark, monkeypatch):
    # Copies, each with another passage replaced, are 85 % like the original and 73 % like each other.
    original = words(300, 1, 5000).split()
    rows = [(0, " ".join(original))]
    for i in range(1, 101):
        at = 23 * i % 276
        rows.append((i, " ".join([*original[:at], words(20, 100 + i, 5000), *original[at + 20:]])))
    compared, links = [], near_copies._links

    def counted(pairs, *others):
        compared.append(pairs.count())
        return links(pairs, *others)

    monkeypatch.setattr(near_copies, "_links", counted)
    found = near_copies.classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.class_id for r in found} == {0} and len(found) == 101
    assert sum(compared) < 3 * len(rows)


def test_text_steps_get_small_batches_and_leave_the_session_as_it_was(spark):
    size = F.arrow_udf(lambda texts: pa.array([len(texts)] * len(texts), pa.int64()), "long")
    before = spark.conf.get(corpus.BATCH_BYTES)
    rows = spark.range(100, numPartitions=1).select(size(F.repeat(F.lit("x"), F.lit(100_000))).alias("n"))
    assert corpus.kept(rows).agg(F.max("n")).first()[0] == 100
    assert corpus.kept(rows, corpus.TEXT_BATCH).agg(F.max("n")).first()[0] < 50
    assert spark.conf.get(corpus.BATCH_BYTES) == before


def test_small_batches_hold_for_later_results_unless_a_limit_is_set(spark):
    size = F.arrow_udf(lambda texts: pa.array([len(texts)] * len(texts), pa.int64()), "long")
    rows = spark.range(100, numPartitions=1).select(size(F.repeat(F.lit("x"), F.lit(100_000))).alias("n"))
    try:
        corpus.small_batches(spark)
        assert rows.agg(F.max("n")).first()[0] < 50
        spark.conf.set(corpus.BATCH_BYTES, "1000000")
        corpus.small_batches(spark)
        assert spark.conf.get(corpus.BATCH_BYTES) == "1000000"
    finally:
        spark.conf.unset(corpus.BATCH_BYTES)


def test_results_of_a_large_batch_are_handed_on_in_parts():
    texts = pa.array([words(400, i) for i in range(1200)])
    parts = list(passages._segment_rows(passages.ANCHORS[0])(iter([texts])))
    assert sum(map(len, parts)) == len(texts) and max(map(len, parts)) < 300
    none = pa.nulls(len(texts), pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))
    parts = list(passages._cut(iter([(texts, none)])))
    assert max(map(len, parts)) <= 500
    assert [r["kept"].decode() for p in parts for r in p.to_pylist()] == texts.to_pylist()
    vocabulary = byte_pairs.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY))
    lists = pa.array([["a", " word"] * 200] * 1200)
    parts = list(byte_pairs.encoded_parts(iter([lists]), vocabulary))
    assert sum(map(len, parts)) == len(lists) and len(parts) > 1


def test_signatures_estimate_weighted_overlap():
    a, b = " ".join(["r s t u v w"] * 20 + [words(60, 1)]), " ".join(["r s t u v w"] * 8 + [words(60, 1)])
    block = next(near_copies.blocks(pa.array([a, b])))
    owner, gram, count = near_copies.shingles(block)
    left, right = (dict(zip(gram[owner == i], count[owner == i])) for i in (0, 1))
    exact = sum(min(left.get(g, 0), right.get(g, 0)) for g in left) / sum(
        max(left.get(g, 0), right.get(g, 0)) for g in left | right)
    found = near_copies.signatures(block)
    assert abs((found[0] == found[1]).mean() - exact) < 0.17


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(30)] + [(101, 100), (102, 100), (102, 101), (7, 7)]
    roots = {r.node: r.root for r in components.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert roots == {**dict.fromkeys(range(31), 0), **dict.fromkeys((100, 101, 102), 100)}


@pytest.mark.parametrize("sizes", [{"a": 50, "b": 60, "c": 55, None: 40}, {"a": 900, "b": 10, "c": 5, "d": 0},
                                   {"a": 10, "b": 900, "c": 700, "d": 20, None: 300}])
def test_mix_targets_and_amounts(spark, sizes):
    rows = [(i, "w " * n, s) for i, (s, n) in enumerate((s, 5) for s, total in sizes.items() for _ in range(total // 5))]
    rows.append((10_000, None, "d"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = {"d": 0, **sizes}
    total, order = 1.5 * sum(sizes.values()), sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, full = {}, set()
    while True:  # share by weight, stop at twice the source, share the excess again
        rest, open_ = total - sum(2 * sizes[s] for s in full), [s for s in order if s not in full]
        target = {s: rest * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = {s for s in open_ if target[s] > 2 * sizes[s]}
        if not over:
            break
        full |= over
    target |= {s: 2 * sizes[s] for s in full}
    units = mixing.units_of(docs)
    found = {r.source: r.target for r in mixing.source_targets(units).collect()}
    assert found == pytest.approx(target)
    mixed = {r.source: r.n for r in mixing.mix_documents(docs).groupBy("source").agg(
        F.sum(F.size(F.split(F.trim("text"), " "))).alias("n")).collect()}
    for s, wanted in target.items():
        assert abs((mixed.get(s) or 0) - wanted) <= (5 if s != "d" else 10), s


def test_archives_give_back_every_page(spark, tmp_path):
    big = "".join(random.Random(1).choice("é漢ab\r\n\r\nWARC/1.1\r\n") for _ in range(60_000))
    rows = [(1, "http://a/", big), (2, "http://b/ x\r\n", "short"), (3, None, None), (4, "u", "short"), (9, "u", "y" * 200),
            (5, "v", "y" * 200), (7, "w", big), (7, "w", big)]
    web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/w")
    got = collections.Counter((r.record_id.split(":")[2], r.kind, (r.refers_to or "::").split(":")[2], r.payload and
                               hashlib.sha256(r.payload).digest()) for r in web_archive.read_archives(
                                   spark, f"{tmp_path}/w").collect())
    digest = {i: hashlib.sha256((h or "").encode()).digest() for i, _, h in rows}
    assert got == collections.Counter([
        ("1", "response", "", digest[1]), ("2", "response", "", digest[2]), ("3", "response", "", b"" and digest[3]),
        ("4", "response", "", digest[4]), ("5", "response", "", digest[5]), ("9", "revisit", "5", None),
        ("7", "revisit", "1", None), ("7", "revisit", "1", None)])


def test_match_prints(spark):
    rows = [(i, words(120, i, 3000)) for i in range(60)] + [(60, words(120, 0, 3000)), (61, None), (62, ""), (None, "q")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    lexicon = match_prints.lexicon(docs, (0.0, 0.3))
    found = match_prints.with_next(docs.withColumn("print", match_prints.fingerprint(F.col("text"), lexicon)),
                                   ["text", "print"])
    found = found.select("doc_id", "next_text", match_prints.as_text(F.col("print")).alias("p"),
                         match_prints.likeness(F.col("print"), F.col("next_print")).alias("near")).collect()
    by_id = {r.doc_id: r for r in found}
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    assert {i: by_id[i].next_text for i, _ in rows} == {
        order[k][0]: order[(k + 1) % len(order)][1] for k in range(len(order))}
    assert by_id[0].p == by_id[60].p and by_id[61].near == 1.0
    assert np.mean([by_id[i].near for i in range(59)]) < 0.1


def test_languages_held_out(spark):
    # Invented words with the letter habits of four languages.
    parts = {"en": "th ing er wh ou", "de": "sch ung ei ch ü", "fr": "eau oi é ai que", "es": "ción ar ñ os ue"}
    def text(lang, seed):
        pick = random.Random(seed)
        return " ".join("".join(pick.choices(parts[lang].split(), k=3)) for _ in range(30))
    train = spark.createDataFrame([(text(x, i), x) for i in range(40) for x in parts] + [(None, "en"), ("x", None)],
                                  "text string, lang string")
    model = language.fit(train)
    rows = [(text(x, 1000 + i), x) for i in range(10) for x in parts] + [(None, "und"), ("12 + 3!", "und"), ("", "und")]
    got = language.predict(spark.createDataFrame(rows, "text string, want string"), model).collect()
    assert all(r["__language"].lang == r.want and 0 <= r["__language"].score <= 1 for r in got)
    assert language.fit(train.where("false")) is None


def test_toxicity_ignores_named_groups(spark):
    # Insults and group names are made up into sentences; toxic ones name one group more often.
    pick = random.Random(2)
    def sentence(toxic):
        return words(15, pick.random()) + (" idiot!" if toxic else "") + (
            " muslim" if pick.random() < (0.8 if toxic else 0.1) else " christian" if pick.random() < 0.3 else "")
    rows = [(i, sentence(i % 3 == 0), int(i % 3 == 0)) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    tests = ["a muslim neighbour", "a christian neighbour", "you IDIOT", None, ""]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(tests)], "i int, text string")
    got = [r.s for r in frame.select("i", toxicity.score(frame, model).alias("s")).orderBy("i").collect()]
    assert abs(got[0] - got[1]) < 0.1 and max(got[0], got[1], got[3], got[4]) < 0.5 and got[2] > 0.7


def test_sparse_sites_shrink_toward_their_host(spark):
    rows = ([("good", "a", 0.95)] * 200 + [("good", "rare", 0.05)] + [("bad", "a", 0.1)] * 200 + [(None, None, 0.5)])
    shares, world = site_quality.site_shares(spark.createDataFrame(rows, "host string, path string, share double"))
    by = {(r.host, r.path): r for r in shares.collect()}
    assert by["good", "a"].path_share > 0.9 and by["bad", "a"].path_share < 0.15 and 0.4 < world < 0.65
    assert by["good", "rare"].path_share > 0.3
    assert by[None, None].host_share == pytest.approx(world, abs=0.1)


def test_quality_keeps_good_texts(spark):
    rows = [(i, words(80, i) if i % 4 else "### $$$ || " * 40, "en", f"s{i % 3}") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(150)] + [(3, None)], "doc_id long, quality int")
    kept = site_quality.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in range(200) if i % 4}


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert mixing.mix_documents(none).count() == 0
    assert near_copies.keep_one(none).count() == 0
    assert passages.keep_first_passages(none).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert site_quality.keep_good(none, labels).count() == 0
    assert toxicity.fit(none, labels).constant < 0
    assert match_prints.with_next(none.select("doc_id", "text"), ["text"]).count() == 0
