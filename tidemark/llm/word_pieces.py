"""BPE with word ends: each distinct word is encoded once, in a table of words.

Texts are split into words, and the corpus's words counted.  The words are
lower-cased and encoded as table rows; documents then look up the ids of their words by
position.  The table that travels to the tasks holds the most frequent words, up
to a fixed number, which are nearly all words of a text.  The others are too many
to travel and too rare to gain from it: each Arrow batch encodes its own, once.

Decoding looks the ids up in the list of pieces and joins these by a space.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import corpus
from tidemark.llm.text_blocks import sliced

VOCABULARY = "word_bpe_49k.json"
WORD_END = "</w>"
# Size of the table of words that is sent to the tasks: rows, and bytes of its longest word.
TABLE_WORDS = 400_000
TABLE_WORD_BYTES = 48
# Texts whose words are counted, and words that are turned into ids at a time, about; they bound a task's memory.
_ROWS = 1000
_SLICE = 1 << 19

# Unicode white space, which Java's \s is not.
_WHITE = r"\x09-\x0D\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
# The vocabulary's split pattern for texts in any case, with its white space spelled out.
SPLIT = (r"\p{L}++|\p{N}|'(?:[sStTmMdD]|[rRvV][eE]|[lL][lL])"
         rf"|[^{_WHITE}\p{{L}}\p{{N}}]++")
_PYTHON_SPLIT = regex.compile(regex.sub(r"\\x\{(\w+)\}", lambda m: rf"\u{m[1]:0>4}", SPLIT))
# Characters that stay as they are when a text is composed (NFC), whatever is next to them, and one when lower-cased.
_COMPOSED = r"\x{0}-\x{12F}\x{131}-\x{2FF}\x{2010}-\x{2027}\x{2030}-\x{205E}\x{20A0}-\x{20BF}"


class Pieces:
    """Pieces by id, merges by rank, and special tokens of a vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self.ids: dict[str, int] = dict(content["model"]["vocab"])
        merges = [m if isinstance(m, list) else m.split(" ") for m in content["model"]["merges"]]
        self.merges = {(a, b): rank for rank, (a, b) in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.ids.update(self.special)

    @cached_property
    def texts(self) -> pa.Array:
        """The piece of each id; NULL where there is none."""
        out: list[str | None] = [None] * (max(self.ids.values()) + 1)
        for piece, i in self.ids.items():
            out[i] = piece
        return pa.array(out, pa.string())

    @cached_property
    def letters(self) -> list[str]:
        """The printable character that stands for each byte.

        Printable ones of Latin-1 stand for themselves, the others follow from U+0100 on.
        """
        own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        other = {b: chr(256 + k) for k, b in enumerate(sorted(set(range(256)) - set(own)))}
        return [other.get(b, chr(b)) for b in range(256)]

    def encode(self, word: str) -> list[int]:
        """Ids of one word in lower case: the merge of lowest rank is applied, the leftmost first, while there is one."""
        if word in self.special:
            return [self.special[word]]
        parts: list[str | None] = [self.letters[b] for b in word.lower().encode()]
        parts[-1] += WORD_END
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        queue = [(rank, i, i + 1, pair) for i, pair in enumerate(zip(parts, parts[1:]))
                 if (rank := self.merges.get(pair)) is not None]
        heapq.heapify(queue)
        while queue:
            _, i, j, pair = heapq.heappop(queue)
            if (parts[i], parts[j]) != pair or after[i] != j:
                continue
            parts[i], parts[j] = pair[0] + pair[1], None
            after[i] = k = after[j]
            if k < len(parts):
                before[k] = i
            for a, b in ((before[i], i), (i, k)):
                if a >= 0 and b < len(parts) and (rank := self.merges.get((parts[a], parts[b]))) is not None:
                    heapq.heappush(queue, (rank, a, b, (parts[a], parts[b])))
        return [self.ids[p] for p in parts if p is not None]


def split(text: str, special: dict[str, int]) -> list[str]:
    """The words of a text; a special token is one word."""
    found = []
    for part in regex.split("(" + "|".join(map(regex.escape, special)) + ")", text):
        if part in special:
            found.append(part)
        else:
            # Capital sigma becomes the same letter everywhere in a word.
            found.extend(_PYTHON_SPLIT.findall(unicodedata.normalize("NFC", part).replace("\u03A3", "\u03C3").lower()))
    return found


def words_of(text: Column, pieces: Pieces) -> Column:
    """The words of a text in order, in any case, white space dropped; none for NULL.

    Texts with special tokens, or with characters that may have to be composed, are
    left to ``all_words``: they stand whole behind a NULL.
    """
    text = corpus.whole_text(text)
    plain = text.rlike(rf"\A[{_COMPOSED}]*+\z")
    for token in pieces.special:
        plain &= ~text.contains(token)
    return F.when(plain, F.regexp_extract_all(text, F.lit(SPLIT), F.lit(0))).otherwise(
        F.array(F.lit(None).cast("string"), text))


def all_words(lists: pa.ListArray, special: dict[str, int]) -> pa.ListArray:
    """The lists from ``words_of``, with the texts split that it left whole."""
    whole = np.flatnonzero(pc.is_null(pc.list_element(lists.filter(pc.greater(lists.value_lengths(), 0)), 0))
                           .to_numpy(zero_copy_only=False))
    if not len(whole):
        return lists
    whole = np.flatnonzero(lists.value_lengths().to_numpy(zero_copy_only=False) > 0)[whole]
    parts, first = [], 0
    for row in whole.tolist():
        parts += [lists.slice(first, row - first), pa.array([split(lists[row].as_py()[1], special)], lists.type)]
        first = row + 1
    return pa.concat_arrays([*parts, lists.slice(first)])


def _encoded(shared) -> Column:
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for words in batches:
            yield pa.array([shared.value.encode(w) for w in words.to_pylist()], pa.list_(pa.int32()))

    return F.arrow_udf(ids, "array<int>")


def word_table(words: DataFrame, shared, rows: int = TABLE_WORDS) -> DataFrame:
    """The most frequent distinct words, at most ``rows``, with their ``ids``.

    ``words`` has an array column ``words``.  Words are taken by count, in steps of
    a twelfth of an octave, as long as all of a step find room.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), _ROWS):
                found = pc.value_counts(all_words(batch.column(0).slice(first, _ROWS), shared.value.special).flatten())
                yield pa.record_batch({"word": found.field(0), "n": found.field(1)})

    counts = corpus.kept(words.mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
                         .where(F.octet_length("word") <= TABLE_WORD_BYTES)
                         .withColumn("step", F.floor(F.log2("n") * 12).cast("int")), corpus.TEXT_BATCH)
    steps = sorted(counts.groupBy("step").count().collect(), reverse=True)
    room = np.cumsum([s["count"] for s in steps]) <= rows
    least = min((s["step"] for s, fits in zip(steps, room) if fits), default=1 << 30)
    return counts.where(F.col("step") >= least).select("word", _encoded(shared)("word").alias("ids"))


class WordTable:
    """Ids of words, one after another, and the place of each word's first one."""

    def __init__(self, words: pa.Array, ids: pa.ListArray):
        self.words = words
        self.ids = ids.flatten().to_numpy(zero_copy_only=False).astype("<u4")
        self.first = np.append(0, np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)))

    @classmethod
    def collect(cls, table: DataFrame) -> "WordTable":
        """Bring a table of bounded size to the driver."""
        rows = table.toArrow().combine_chunks()
        ids = rows.column("ids").combine_chunks() if rows.num_rows else pa.array([], pa.list_(pa.int32()))
        words = rows.column("word").combine_chunks() if rows.num_rows else pa.array([], pa.string())
        return cls(*(x.combine_chunks() if isinstance(x, pa.ChunkedArray) else x for x in (words, ids)))

    def encode_rows(self, words: pa.ListArray, pieces: Pieces) -> list[bytes]:
        """The ids of each row's words, packed as little-endian 32-bit integers."""
        coded = pc.dictionary_encode(words.flatten())
        distinct = coded.dictionary
        known = pc.index_in(distinct, value_set=self.words)
        new = [pieces.encode(w) for w in distinct.filter(pc.is_null(known)).to_pylist()]
        ids = np.concatenate([self.ids, np.array([i for word in new for i in word], "<u4")])
        first = np.append(self.first, self.first[-1] + np.cumsum([len(w) for w in new], dtype=np.int64))
        at = known.to_numpy(zero_copy_only=False).astype(float)
        rare = np.isnan(at)
        at[rare] = len(self.words) + np.arange(rare.sum())
        at = at.astype(np.int64)[coded.indices.to_numpy(zero_copy_only=False)]
        size = first[at + 1] - first[at]
        ends = np.append(0, np.cumsum(size))
        stream = ids[np.repeat(first[at] - ends[:-1], size) + np.arange(ends[-1])]
        rows = ends[np.append(0, np.cumsum(words.value_lengths().to_numpy(zero_copy_only=False)))]
        return [stream[a:b].tobytes() for a, b in zip(rows[:-1], rows[1:])]


def encoded_parts(batches: Iterator[pa.Array], table: WordTable, pieces: Pieces) -> Iterator[pa.Array]:
    """The packed ids of lists from ``words_of``, about ``_SLICE`` words at a time, handed on before the next."""
    for lists in batches:
        lists = all_words(lists, pieces.special)
        ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
        first = 0
        while first < len(lists):
            begin = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, begin + _SLICE, side="right")))
            yield pa.array(table.encode_rows(lists.slice(first, last - first), pieces), pa.binary())
            first = last
        pa.default_memory_pool().release_unused()


def encode(docs: DataFrame, vocabulary_path: str, text: str = "text", into: str = "token_ids",
           table_words: int = TABLE_WORDS) -> DataFrame:
    """Add a binary column with the ids of each whole text, as little-endian 32-bit integers.

    NULL and empty texts have no ids.  Special tokens in a text keep their own id.
    The result does not depend on ``table_words``.
    """
    pieces = Pieces(vocabulary_path)
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(pieces)
    words = words_of(F.col(text), pieces)
    table = context.broadcast(WordTable.collect(word_table(docs.select(words.alias("words")), shared, table_words)))

    @F.arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from encoded_parts(batches, table.value, shared.value)

    return docs.withColumn(into, ids(words))


def decode(docs: DataFrame, vocabulary_path: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add the text that packed ids stand for: their pieces, word ends included, joined by spaces.

    NULL counts as no ids and gives an empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Pieces(vocabulary_path))

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for packed in sliced(batches):
            out = [pa.array([], pa.string())]
            for row in packed:
                piece = shared.value.texts.take(pa.array(np.frombuffer(row.as_py() or b"", "<u4")))
                out.append(pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(piece)], pa.int32()), piece), " "))
            yield pa.concat_arrays(out)
            pa.default_memory_pool().release_unused()

    return docs.withColumn(into, texts(F.col(ids)))


def piece_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every whole document, decode the ids again, and return digests of both.

    One row per document: ``doc_id``, ``n_tokens``, ``ids_sha256`` and
    ``decoded_sha256``.  ``tokenizer_dir`` holds the vocabulary file and defaults to
    ``$TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = corpus.read(spark, folder, "documents").select("doc_id", "text")
    # The digests are short, so keeping them costs little and lets the texts pass in small batches.
    return corpus.kept(decode(encode(docs, path), path).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")),
        corpus.TEXT_BATCH)
