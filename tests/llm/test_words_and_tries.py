"""Word pieces, spelling variants and the conversation trie, each against a plain version of itself."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidemark.llm import prefix_trie, spelling, word_pieces


def _documents(spark, texts: list[str | None]):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


@pytest.mark.parametrize("table_words", [0, 3, 400_000])
def test_word_pieces_equal_the_library(spark, table_words):
    path = os.path.join(os.environ["TOKENIZER_DIR"], word_pieces.VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    texts = [None, "", " \t", "A<|endoftext|>b <|ENDOFTEXT|>", "ΑΣ Σ", "été Å", "İstanbul", "x" * 5000,
             "don'T we'LL 'S", "日本語 12345", "a\x1cb\x85c\xa0d", "ok!! 👍🏽", "the same the same", "word " * 300_000]
    docs = word_pieces.decode(word_pieces.encode(_documents(spark, texts), path, table_words=table_words), path)
    for row in docs.collect():
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert bytes(row.token_ids) == np.array(ids, "<u4").tobytes()
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_registered_word_piece_job(spark, scratch):
    docs = _documents(spark, [None, "Two words"])
    docs.write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in word_pieces.piece_digests(spark, scratch).collect()}
    assert rows[0].n_tokens == 0 and rows[0].ids_sha256 == rows[0].decoded_sha256 == hashlib.sha256().hexdigest()
    assert rows[1].decoded_sha256 == hashlib.sha256(b"two</w> words</w>").hexdigest()


def test_ids_of_a_large_batch_are_handed_on_in_parts():
    pieces = word_pieces.Pieces(os.path.join(os.environ["TOKENIZER_DIR"], word_pieces.VOCABULARY))
    table = word_pieces.WordTable(pa.array([], pa.string()), pa.array([], pa.list_(pa.int32())))
    lists = pa.array([["two", "words"] * 300] * 2000)
    parts = list(word_pieces.encoded_parts(iter([lists]), table, pieces))
    assert sum(map(len, parts)) == len(lists) and len(parts) > 2
    assert len({row.as_py() for part in parts for row in part}) == 1


def _near(a: str, b: str) -> bool:
    """Whether two words differ by exactly one inserted, deleted or replaced letter."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_spelling_variants_equal_all_pairs(spark):
    draw = random.Random(5)
    words = Counter()
    for _ in range(60):
        word = "".join(draw.choice("abéz") for _ in range(draw.randint(7, 9)))
        words[word] += draw.choice([2, 30, 400])
        at = draw.randrange(len(word))
        words[word[:at] + draw.choice(["", "q", "qa"]) + word[at + 1:]] += draw.randint(1, 40)
    got = spelling.variants(spark.createDataFrame([(w,) for w in [*words.elements(), None, "short"]], "word string"))
    words = {w: n for w, n in words.items() if n >= 2 and len(w) >= 7}
    form = {}
    for word, n in words.items():
        best = min((w for w in words if _near(w, word)), key=lambda w: (-words[w], w), default=None)
        if best is not None and words[best] >= 10 * n:
            form[word] = best

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    assert {tuple(r) for r in got.collect()} == {
        (w, form.get(w), root(w), n, sum(_near(w, o) for o in words), words.get(form.get(w))) for w, n in words.items()}
    assert form and spelling.variants(spark.createDataFrame([], "word string")).collect() == []


def _trie(rows: list[tuple]) -> set[tuple]:
    """Every node by plain grouping of all beginnings."""
    turns = defaultdict(list)
    for conversation, turn, role, text in rows:
        turns[conversation].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(v)) for c, v in turns.items()}
    members = defaultdict(list)
    for c, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(c)
    out = set()
    for top in members:
        below = [p for p in members if p[:len(top)] == top]
        ends = ",".join(map(str, sorted(c for c in members[top] if len(paths[c]) == len(top))))
        out.add((min(members[top]), len(top), min(members[top[:-1]]) if top else None, len(members[top]),
                 sum(len(p) == len(top) + 1 for p in below),
                 sum(not any(q[:-1] == p for q in members if q) for p in below),
                 sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p),
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("shard_turns", [3, 40, 50_000])
def test_conversation_trie_equals_plain_grouping(spark, shard_turns):
    """Made-up turns with few different texts, so that many conversations begin alike."""
    draw = random.Random(9)
    rows = [(c, t, draw.choice(["user", None]), draw.choice(["hi there", "yes", None]))
            for c in range(0, 5000, 90) for t in range(draw.randint(1, 5))]
    rows += [(7, None, "user", "first"), *((8, t, "user", "a long one") for t in range(300))]
    steps = prefix_trie.step_lists(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {tuple(r) for r in prefix_trie.nodes(steps, shard_turns).collect()} == _trie(rows)


def test_no_conversation_gives_no_node(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.conversation_trie(none).collect() == []
