"""The trie of shared beginnings of conversations, as balanced parentheses.

Training on conversations that begin alike repeats the same words.  The trie has
a node for every different beginning: its members are the conversations that
start so, and what it saves are the words that need not be read again for each
further member.

Conversations are reduced to digests of their turns, sorted, and cut into shards.
In a shard the trie is a string of parentheses: a node is an opening one, and its
subtree ends where that is closed.  Blocks with the least excess of opening over
closing parentheses find that place; counts and sums over a subtree then are
differences of running totals.  Only nodes on the first and the last path of a
shard, its spines, can also be in another shard; they are merged at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import corpus
from tidemark.operators.dims import checked_broadcast

# Turns that one task makes a trie of, about.
SHARD_TURNS = 50_000
# Ids are joined to texts in ranges of so many, so that no row holds all members of a hot node.
_ID_RANGE = 1 << 10
_NO_ENDS = hashlib.sha256().hexdigest()
_STEP = "struct<a: bigint, b: bigint, words: int>"
_NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string, words long, spine binary, parent_spine binary")
RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def step_lists(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``steps``, a digest and the word count of each turn, in order.

    Turns are ordered by ``turn``, NULL first, equal ones by digest; NULL roles
    and texts count as empty.  Rows without ``conv_id`` belong to no conversation
    and are left out.
    """
    role, text = corpus.whole_text(F.col("role")), corpus.whole_text(F.col("text"))
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.struct("turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"),
                            corpus.word_count(text).cast("int").alias("words")).alias("step"))
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps")).select(
        "conv_id", F.transform("steps", lambda s: F.struct(s["a"], s["b"], s["words"])).cast(f"array<{_STEP}>")
        .alias("steps"))


class Parentheses:
    """A balanced string of parentheses with the least excess of every block of 1, 2, 4, ... of them."""

    def __init__(self, opening: np.ndarray):
        self.opening = opening
        level = np.cumsum(np.where(opening, 1, -1)).astype(np.int32)
        self.excess, levels = level, [level]
        while len(level) > 1:
            level = np.append(level, np.full(len(level) % 2, np.iinfo(np.int32).max, np.int32))
            levels[-1] = level
            level = np.minimum(level[::2], level[1::2])
            levels.append(level)
        self._least = np.concatenate(levels)
        self._begin = np.append(0, np.cumsum([len(x) for x in levels]))[:-1]

    def find_close(self, at: np.ndarray) -> np.ndarray:
        """Where the parentheses opened at these places are closed: the excess is below theirs for the first time."""
        own = self.excess[at]
        place, level = at + 1, np.zeros(len(at), np.int64)
        todo = np.arange(len(at))
        while len(todo):
            p, k = place[todo], level[todo]
            below = self._least[self._begin[k] + p] < own[todo]
            found = below & (k == 0)
            # Into the block, or on to the next one, which may begin a larger block.
            p = np.where(below, np.where(k > 0, p * 2, p), p + 1)
            k = np.where(below, np.maximum(k - 1, 0), k)
            up = ~below & (p % 2 == 0)
            place[todo], level[todo] = np.where(up, p // 2, p), k + up
            todo = todo[~found]
        return place


def _shared_steps(steps: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many first steps each path shares with the one before it; 0 for the first path."""
    both = np.minimum(sizes[1:], sizes[:-1])
    ends = np.cumsum(both)
    step = np.arange(both.sum()) - np.repeat(ends - both, both)
    same = (steps[np.repeat(begins[1:], both) + step] == steps[np.repeat(begins[:-1], both) + step]).all(axis=1)
    shared = both.copy()
    other = np.flatnonzero(~same)
    np.minimum.at(shared, np.searchsorted(ends, other, side="right"), step[other])
    return np.append(0, shared)


def _least_in(values: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The smallest of ``values[first:first + size]`` for every range."""
    out = np.empty(len(first), values.dtype)
    power, width = np.frexp(size.astype(float))[1] - 1, 1
    for k in range(int(power.max()) + 1):
        own = np.flatnonzero(power == k)
        out[own] = np.minimum(values[first[own]], values[first[own] + size[own] - width])
        values = np.minimum(values[:-width], values[width:]) if len(values) > width else values
        width *= 2
    return out


def _spine_keys(path: np.ndarray) -> list[bytes]:
    """A digest of every beginning of a path, from the empty one on."""
    keys = [b""]
    for step in path:
        keys.append(hashlib.blake2b(keys[-1] + step.tobytes(), digest_size=16).digest())
    return keys


def _shard_nodes(steps: np.ndarray, words: np.ndarray, sizes: np.ndarray, least: np.ndarray, count: np.ndarray,
                 ends: list[str]) -> pa.Table:
    """The nodes of the trie of different paths in order; those on a spine carry what this shard adds to them."""
    begins = np.cumsum(sizes) - sizes
    shared = _shared_steps(steps, begins, sizes)
    new = sizes - shared
    closing = np.append(0, sizes[:-1]) - shared
    # The root is opened first; before each path the nodes it does not share are closed.
    runs = np.concatenate([[0, 1], np.stack([closing, new], axis=1).ravel(), [sizes[-1] + 1]])
    tree = Parentheses(np.repeat(np.arange(len(runs)) % 2 == 1, runs))
    opened = np.flatnonzero(tree.opening)
    n = len(opened)
    subtree = (tree.find_close(opened) - opened + 1) // 2
    node, last = np.arange(n), np.arange(n) + subtree
    depth = tree.excess[opened].astype(np.int64) - 1
    leaf = ~tree.opening[opened + 1]

    def total(values: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(values))
        return sums[last] - sums[node]

    # A path ends at its last node: the last one opened for it, or, for the empty path, the root.
    end = np.cumsum(new)
    own_count, own_least = np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max)
    own_count[end], own_least[end] = count, least
    own_ends = np.full(n, _NO_ENDS, object)
    own_ends[end] = ends
    # Step of the path that opened each node.
    source = np.repeat(begins + shared - (end - new), new) + np.arange(n - 1)
    text = np.append(0, words[source])
    by_depth = np.argsort(depth, kind="stable")
    parent = np.append(0, by_depth[np.searchsorted(depth[by_depth] * n + by_depth, (depth[1:] - 1) * n + node[1:]) - 1])

    spine = np.full(n, None, object)
    for row in (0, len(sizes) - 1):
        at = end[row]
        for key in reversed(_spine_keys(steps[begins[row]:begins[row] + sizes[row]])):
            spine[at] = key
            at = parent[at]
    outer = np.array([key is not None for key in spine])
    members, first = total(own_count), _least_in(own_least, node, subtree)
    return pa.table({
        "conv_id": first, "depth": depth,
        "parent_conv_id": pa.array(first[parent], mask=outer[parent]),
        "n_convs": members,
        # What is on a spine itself is counted when the spines are merged.
        "n_children": np.bincount(parent[1:][~outer[1:]], minlength=n),
        "n_leaves": total(leaf & ~outer), "saved_tokens": total(np.where(outer, 0, (members - 1) * text)),
        "ends_sha256": pa.array(own_ends, pa.string()), "words": text, "spine": pa.array(spine, pa.binary()),
        "parent_spine": pa.array(np.append(None, spine[parent[1:]]), pa.binary())})


def _shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one shard, whose rows come ordered by path, and by id range where a path has several rows."""
    steps, words, sizes, least, count, ends = [], [], [], [], [], []
    last, digest = None, None
    for batch in batches:
        lists = batch.column("steps")
        flat = lists.flatten()
        path = np.stack([flat.field(k).to_numpy(zero_copy_only=False) for k in (0, 1)], axis=1)
        n_words = flat.field(2).to_numpy(zero_copy_only=False).astype(np.int64)
        bounds = np.append(0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)))
        for row, (low, n, ids) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("least", "n", "ids")))):
            own = path[bounds[row]:bounds[row + 1]]
            if last is not None and np.array_equal(own, last):
                digest.update(b"," + ids.encode())
                least[-1], count[-1] = min(least[-1], low), count[-1] + n
                ends[-1] = digest.hexdigest()
                continue
            last, digest = own, hashlib.sha256(ids.encode())
            steps.append(own)
            words.append(n_words[bounds[row]:bounds[row + 1]])
            sizes.append(len(own))
            least.append(low)
            count.append(n)
            ends.append(digest.hexdigest())
    if sizes:
        yield from _shard_nodes(np.concatenate(steps), np.concatenate(words), np.array(sizes, np.int64),
                                np.array(least, np.int64), np.array(count, np.int64), ends).to_batches()


def _merge_spines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per spine node, from what each shard adds to it."""
    rows = [batch for batch in batches if batch.num_rows]
    if not rows:
        return
    rows = pa.Table.from_batches(rows).combine_chunks()
    keys = rows.column("spine").to_pylist()
    number: dict[bytes, int] = {}
    at = np.array([number.setdefault(k, len(number)) for k in keys])
    n = len(number)
    one = np.empty(n, np.int64)
    one[at] = np.arange(len(at))
    col = {c: rows.column(c).to_numpy() for c in ("conv_id", "depth", "n_convs", "n_children", "n_leaves",
                                                  "saved_tokens", "words")}
    sums = {c: np.zeros(n, np.int64) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")}
    for c, values in sums.items():
        np.add.at(values, at, col[c])
    first = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(first, at, col["conv_id"])
    ends = np.full(n, _NO_ENDS, object)
    for i, digest in zip(at, rows.column("ends_sha256").to_pylist()):
        if digest != _NO_ENDS:
            ends[i] = digest
    depth = col["depth"][one]
    above = rows.column("parent_spine").to_pylist()
    parent = np.array([number[above[i]] if depth[k] else -1 for k, i in enumerate(one)])
    np.add.at(sums["n_children"], parent[depth > 0], 1)
    # Sums over subtrees so far lack the spines' own nodes.
    own_part = {"n_leaves": (sums["n_children"] == 0).astype(np.int64),
                "saved_tokens": (sums["n_convs"] - 1) * col["words"][one]}
    order = np.argsort(depth, kind="stable")
    cuts = np.searchsorted(depth[order], np.arange(depth.max() + 2))
    for d in range(int(depth.max()), 0, -1):
        own = order[cuts[d]:cuts[d + 1]]
        for values in own_part.values():
            np.add.at(values, parent[own], values[own])
    for c, values in own_part.items():
        sums[c] += values
    yield from pa.table({
        "conv_id": first, "depth": depth, "parent_conv_id": pa.array(first[parent], mask=depth == 0), **sums,
        "ends_sha256": pa.array(ends, pa.string()), "words": col["words"][one],
        "spine": pa.array(list(number), pa.binary()),
        "parent_spine": pa.array([None] * n, pa.binary())}).to_batches()


def nodes(paths: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """All nodes of the trie of ``paths``, which has unique ``conv_id`` and ``steps`` as from ``step_lists``.

    A node's ``conv_id`` is the smallest of its members, ``depth`` its number of
    turns, ``n_convs`` its members, ``n_children`` the nodes right below it,
    ``n_leaves`` the childless ones of its subtree.  ``saved_tokens`` sums, over its
    subtree, the words of each node's last turn times its members but one.
    ``ends_sha256`` is the digest of the ids of the members that end there, in order
    and joined by commas.  Conversations without turns are members of the root
    alone; without any conversation there is no node.
    """
    part = F.floor(F.col("conv_id") / _ID_RANGE)
    rows = corpus.kept(paths.groupBy("steps", part.alias("part")).agg(
        F.min("conv_id").alias("least"), F.count(F.lit(1)).alias("n"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    turns = rows.agg(F.sum(F.size("steps"))).first()[0] or 0
    shards = rows.repartitionByRange(turns // shard_turns + 1, "steps").sortWithinPartitions("steps", "part")
    found = corpus.kept(shards.mapInArrow(_shard, _NODE))
    # Two paths for each shard.
    spines = corpus.kept(found.where(F.col("spine").isNotNull()).coalesce(1).mapInArrow(_merge_spines, _NODE))
    above = spines.select(F.col("spine").alias("__above"), F.col("conv_id").alias("__conv_id"))
    inner = found.where(F.col("spine").isNull()).join(
        checked_broadcast(above), F.col("parent_spine") == F.col("__above"), "left")
    return inner.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "__conv_id")).select(*RESULT).union(
        spines.select(*RESULT))


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """``nodes`` of a table of turns: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return nodes(step_lists(conversations))


def first_steps(steps: Column, count: Column) -> Column:
    """The first ``count`` steps of a conversation, all if it has fewer."""
    return F.slice(steps, F.lit(1), count)
