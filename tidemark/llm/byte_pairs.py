"""Byte-level BPE encoding and decoding by replaying merges over a corpus of words.

Spark splits every text by the vocabulary's pattern.  Each Arrow batch then is
a small corpus: its distinct words are laid out in one array, an inverted index
leads from each mergeable pair to the positions where it stands, and the merges
are applied in rank order to all words at once.  After a merge only the pairs
with the new token's neighbours change.  Token ids are 32-bit little-endian
integers in a binary column, the form in which training jobs read them.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import corpus
from tidemark.llm.text_blocks import sliced

# Unicode white space, which Java's \s is not.
_WHITE = r"\x09-\x0D\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
# The split pattern published with the vocabulary, with its white space spelled out.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
         rf"| ?[^{_WHITE}\p{{L}}\p{{N}}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
NO_MERGE = np.int64(1 << 40)
# Words that are turned into token ids at a time.
_SLICE = 1 << 18
# Words that merges are replayed over at a time, about; bounds a task's memory.
CORPUS_WORDS = 250_000


class Vocabulary:
    """Mergeable ranks: the bytes of every token, by id."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Read a rank file: a token in base64 and its rank on each line."""
        with open(path, "rb") as lines:
            ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
        return cls([ranks.get(i, b"") for i in range(max(ranks) + 1)])

    @cached_property
    def byte_ids(self) -> np.ndarray:
        """Token id of each single byte."""
        ids = {t: i for i, t in enumerate(self.tokens)}
        return np.array([ids[bytes([b])] for b in range(256)], np.int64)

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Every pair of tokens that joins to a token, as sorted keys, and the joined token's rank."""
        ids = {t: i for i, t in enumerate(self.tokens) if t}
        found = {(ids[t[:cut]] << 32) | ids[t[cut:]]: rank for t, rank in ids.items()
                 for cut in range(1, len(t)) if t[:cut] in ids and t[cut:] in ids}
        keys = np.array(sorted(found), np.int64)
        return keys, np.array([found[k] for k in keys.tolist()], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair, ``NO_MERGE`` where there is none."""
        keys, ranks = self.pairs
        wanted = (left << 32) | right
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, ranks[at], NO_MERGE)


def replay_merges(data: np.ndarray, starts: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of words laid out one after another, and each word's first token.

    ``data`` holds the bytes of all words, ``starts`` the first byte of each
    (no word is empty).  The second result has one entry more than the words.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64), np.zeros(len(starts) + 1, np.int64)
    # Position n stands for "no neighbour".
    token = np.append(vocabulary.byte_ids[data], 0)
    after, before = np.arange(1, n + 2), np.arange(-1, n)
    after[np.append(starts[1:], n) - 1] = n
    before[starts] = n
    merge = np.full(n + 1, NO_MERGE)
    inner = np.flatnonzero(after[:n] < n)
    merge[inner] = vocabulary.rank(token[inner], token[inner + 1])

    index: dict[int, list[np.ndarray]] = {}
    queue: list[int] = []

    def add(positions: np.ndarray, ranks: np.ndarray) -> None:
        if len(positions) > 1:
            order = np.argsort(ranks, kind="stable")
            positions, ranks = positions[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            groups = np.split(positions, cuts) if len(cuts) else [positions]
            heads = ranks[np.append(0, cuts)].tolist()
        else:
            groups, heads = [positions], ranks.tolist()
        for rank, group in zip(heads, groups):
            if rank in index:
                index[rank].append(group)
            else:
                index[rank] = [group]
                heapq.heappush(queue, rank)

    open_pairs = np.flatnonzero(merge < NO_MERGE)
    if len(open_pairs):
        add(open_pairs, merge[open_pairs])
    while queue:
        rank = heapq.heappop(queue)
        found = index.pop(rank)
        at = np.unique(np.concatenate(found)) if len(found) > 1 else found[0]
        at = at[merge[at] == rank]
        if not len(at):
            continue
        # Of pairs that share a token, as in "aaaa", the first, third, ... are merged.
        chained = merge[before[at]] == rank
        if chained.any():
            order = np.arange(len(at))
            at = at[(order - np.maximum.accumulate(np.where(chained, 0, order))) % 2 == 0]
        gone = after[at]
        following = after[gone]
        token[at], token[gone] = rank, -1
        after[at], before[following] = following, at
        merge[gone] = NO_MERGE
        # Only pairs with the new tokens can have changed.
        touched = np.concatenate([at, before[at]])
        touched = touched[touched < n]
        right = after[touched]
        ranks = np.where(right < n, vocabulary.rank(token[touched], token[right]), NO_MERGE)
        merge[touched] = ranks
        live = ranks < NO_MERGE
        if live.any():
            add(touched[live], ranks[live])
    alive = token[:n] >= 0
    first = np.append(0, np.cumsum(alive))[np.append(starts, n)]
    return token[:n][alive], first


def encode_words(words: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """Token ids of each row's words, packed as little-endian 32-bit integers."""
    coded = pc.dictionary_encode(words.flatten())
    if isinstance(coded, pa.ChunkedArray):
        coded = coded.combine_chunks()
    distinct = coded.dictionary.cast(pa.large_binary())
    bounds = np.frombuffer(distinct.buffers()[1], np.int64)[distinct.offset:distinct.offset + len(distinct) + 1] \
        if len(distinct) else np.zeros(1, np.int64)
    data = np.frombuffer(distinct.buffers()[2], np.uint8)[bounds[0]:bounds[-1]] if len(distinct) \
        else np.zeros(0, np.uint8)
    ids, first = replay_merges(data, bounds[:-1] - bounds[0], vocabulary)
    ids = ids.astype("<u4")
    codes = coded.indices.to_numpy(zero_copy_only=False)
    rows = np.append(0, np.cumsum(pc.list_value_length(words).fill_null(0).to_numpy(zero_copy_only=False)))
    packed, pending, row = [], [], 0
    for begin in range(0, max(len(codes), 1), _SLICE):
        part = codes[begin:begin + _SLICE]
        lengths = first[part + 1] - first[part]
        ends = np.append(0, np.cumsum(lengths))
        stream = ids[np.repeat(first[part] - ends[:-1], lengths) + np.arange(ends[-1])]
        # Rows that end in this slice are complete; the rest of the last one waits for the next.
        at = 0
        while row < len(words) and rows[row + 1] <= begin + len(part):
            end = ends[rows[row + 1] - begin]
            packed.append(b"".join([*pending, stream[at:end].tobytes()]))
            pending, at, row = [], end, row + 1
        pending.append(stream[at:].tobytes())
    return pa.array(packed, pa.binary())


def encoded_parts(batches: Iterator[pa.Array], vocabulary: Vocabulary) -> Iterator[pa.Array]:
    """``encode_words`` of about ``CORPUS_WORDS`` words at a time, each part handed on before the next."""
    for words in batches:
        rows = np.append(0, np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False)))
        first = 0
        while first < len(words):
            last = max(first + 1, int(np.searchsorted(rows, rows[first] + CORPUS_WORDS, side="right")) - 1)
            yield encode_words(words[first:last], vocabulary)
            first = last
        pa.default_memory_pool().release_unused()


def encode(docs: DataFrame, vocabulary_path: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """Add a binary column with the token ids of each whole text.

    NULL and empty texts have no tokens.  Strings of special tokens are
    ordinary text.  Other columns are returned as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary.load(vocabulary_path))

    @F.arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from encoded_parts(batches, shared.value)

    return docs.withColumn(into, ids(F.regexp_extract_all(corpus.whole_text(F.col(text)), F.lit(SPLIT), F.lit(0))))


def decode(docs: DataFrame, vocabulary_path: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add a binary column with the bytes that packed token ids stand for; NULL counts as no ids."""
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary.load(vocabulary_path))

    @F.arrow_udf("binary")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = shared.value.tokens.__getitem__
        for packed in sliced(batches):
            yield pa.array([b"".join(map(token, np.frombuffer(p.as_py() or b"", "<u4").tolist())) for p in packed],
                           pa.binary())

    return docs.withColumn(into, text(F.col(ids)))


def token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every whole document, decode the ids again, and return digests of both.

    One row per document: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian 32-bit integers) and ``decoded_sha256`` (of the decoded bytes).
    ``tokenizer_dir`` holds the rank file and defaults to ``$TOKENIZER_DIR``.
    """
    return digests(corpus.read(spark, folder, "documents"), tokenizer_dir)


def digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``token_digests`` of any documents with ``doc_id`` and ``text``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    coded = decode(encode(docs.select("doc_id", "text"), path), path)
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
