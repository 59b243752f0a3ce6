"""Removal of long passages that repeat across documents, by recompression.

Every text is rewritten in rounds: runs of one word get a name, then, round
after round, neighbouring symbols that fall into a left and a right class are
paired under a new name.  Names are hashes of what they stand for, so all
tasks name equal content equally without exchanging dictionaries.  What a
symbol becomes depends only on words close by; that range is tracked, so for
each window of words the symbols that its own words determine are known.
The window is filed under the one that covers the most text, which is the same
wherever the window occurs.

Neighbouring windows filed under one symbol form a block.  A symbol found in
one document only has no repeats and its blocks go.  Of the rest, blocks with
equal content repeat as a whole, and only where one symbol has blocks of
different content, at the edges of repeats, are single windows compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.storage import bound_batches, stored
from fleetlens.llm.text import joined, mixed, slices, split_words, word_hashes
from fleetlens.sources.trace import read_table

WINDOW = 50
ROUNDS = 5

_BASES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93))


class Ranges:
    """Hashes of word ranges, each in constant time, from running sums."""

    def __init__(self, symbols: np.ndarray, base: np.uint64):
        powers = np.full(len(symbols) + 1, base)
        inverse = np.full(len(symbols) + 1, pow(int(base), -1, 1 << 64), np.uint64)
        powers[0] = inverse[0] = 1
        self.inverse = np.cumprod(inverse)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(symbols * np.cumprod(powers)[:-1])])

    def __call__(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[first]) * self.inverse[first])


def recompressed(words: np.ndarray, sizes: np.ndarray, document: np.ndarray, rounds: int):
    """Name runs and pairs of symbols; words of different documents never join.

    Returns, for each symbol left, its name, the bytes of text it covers, and
    the range of words that determine it.  At a document's edge the range
    reaches beyond the edge, as other neighbours might change the symbol.
    """
    starts = np.flatnonzero(np.concatenate([[True], (words[1:] != words[:-1]) | (document[1:] != document[:-1])]))
    ends = np.concatenate([starts[1:], [len(words)]])
    length = (ends - starts).astype(np.uint64)
    name = np.where(length > 1, mixed(words[starts] + mixed(length)), words[starts])
    size = np.add.reduceat(sizes, starts)
    owner, low, high = document[starts], starts - 1, ends + 1
    for turn in range(1, rounds + 1):
        right = (mixed(name + np.uint64(turn)) & np.uint64(1)).astype(bool)
        pair = np.zeros(len(name), bool)
        pair[:-1] = ~right[:-1] & right[1:] & (owner[1:] == owner[:-1])
        second = np.concatenate([[False], pair[:-1]])
        # A single of the left class stays one because of its successor, one of the right class because of its predecessor.
        after = np.concatenate([high[1:], high[-1:] + 1])
        before = np.concatenate([low[:1] - 1, low[:-1]])
        high, low = np.where(right, high, after), np.where(right & ~second, before, low)
        following = np.concatenate([name[1:], name[-1:]])
        name = np.where(pair, mixed(name * np.uint64(3) + mixed(following + np.uint64(turn))), name)
        size = np.where(pair, size + np.concatenate([size[1:], size[-1:]]), size)
        name, size, owner, low, high = (x[~second] for x in (name, size, owner, low, high))
    return name, size, low, high


def _preferred(name: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Sort keys that put symbols covering more text first; equal keys mean equal names."""
    rank = (255 - np.minimum(size, 255)).astype(np.uint64)
    return rank << np.uint64(56) | mixed(name) >> np.uint64(8)


def filed_windows(words: np.ndarray, sizes: np.ndarray, document: np.ndarray, window: int, rounds: int):
    """First word of every window, and the symbol it is filed under."""
    first = np.flatnonzero(document[window - 1 :] == document[: max(0, len(words) - window + 1)])
    if not len(first):
        return first, np.empty(0, np.uint64)
    name, size, low, high = recompressed(words, sizes, document, rounds)
    least = [_preferred(name, size)]
    while 2 ** len(least) <= window:
        step = 2 ** (len(least) - 1)
        least.append(np.minimum(least[-1], np.concatenate([least[-1][step:], np.repeat(least[-1][-1:], min(step, len(name)))])))
    begin, end = np.searchsorted(low, first), np.searchsorted(high, first + window, side="right")
    found = end > begin
    level = np.zeros(len(first), np.int64)
    level[found] = np.log2(end[found] - begin[found]).astype(np.int64)
    table = np.stack(least)
    begin, last = np.minimum(begin, len(name) - 1), np.maximum(0, end - (1 << level))
    filed = np.minimum(table[level, begin], table[level, last])
    plain = np.flatnonzero(~found)  # no symbol depends on this window alone: take a single word
    if len(plain):
        keys = _preferred(words, sizes)
        for part in np.array_split(plain, len(plain) // 50_000 + 1):
            filed[part] = ~keys[first[part][:, None] + np.arange(window)].min(axis=1)
    return first, filed


def _words(part: pa.Array):
    bounds, words = split_words(part)
    return bounds, words, word_hashes(words), np.repeat(np.arange(len(part)), np.diff(bounds))


def _lists(owner: np.ndarray, count: int, columns: dict[str, np.ndarray]) -> pa.Array:
    """One list of structs for each of ``count`` texts; ``owner`` is sorted."""
    bounds = pa.array(np.searchsorted(owner, np.arange(count + 1)), pa.int32())
    return pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays([pa.array(v) for v in columns.values()], list(columns)))


def _blocks(window: int, rounds: int):
    @F.arrow_udf("array<struct<symbol:bigint,content:bigint,first:int,windows:int>>")
    def blocks(texts: pa.Array) -> pa.Array:
        found = []
        for part in slices(texts):
            bounds, words, hashes, document = _words(part)
            sizes = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
            first, filed = filed_windows(hashes, sizes, document, window, rounds)
            new = np.ones(len(first), bool)
            new[1:] = (filed[1:] != filed[:-1]) | (document[first[1:]] != document[first[:-1]])
            at = np.flatnonzero(new)
            count = np.diff(np.append(at, len(first)))
            begin = first[at]
            content = Ranges(hashes, _BASES[0])(begin, begin + count + window - 1)
            owner = document[begin]
            columns = {
                "symbol": filed[at].view(np.int64),
                "content": content.view(np.int64),
                "first": (begin - bounds[owner]).astype(np.int32),
                "windows": count.astype(np.int32),
            }
            found.append(_lists(owner, len(part), columns))
        return pa.concat_arrays(found) if found else pa.array([], blocks_type)

    blocks_type = pa.list_(
        pa.struct([("symbol", pa.int64()), ("content", pa.int64()), ("first", pa.int32()), ("windows", pa.int32())])
    )
    return blocks


def _single_windows(window: int):
    @F.arrow_udf("array<struct<one:bigint,two:bigint,first:int>>")
    def windows(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        found, done = [], 0
        for part in slices(texts):
            bounds, _, hashes, _ = _words(part)
            asked = ranges.slice(done, len(part))
            done += len(part)
            owner = np.repeat(np.arange(len(part)), pc.list_value_length(asked).to_numpy(zero_copy_only=False))
            flat = asked.flatten()
            count = flat.field("windows").to_numpy().astype(np.int64)
            first = np.repeat(flat.field("first").to_numpy() - np.cumsum(count) + count, count) + np.arange(count.sum())
            owner = np.repeat(owner, count)
            at = bounds[owner] + first
            one, two = (Ranges(hashes, base)(at, at + window).view(np.int64) for base in _BASES)
            found.append(_lists(owner, len(part), {"one": one, "two": two, "first": first.astype(np.int32)}))
        return pa.concat_arrays(found)

    return windows


def _without(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """Drop the words in ``ranges`` (first word, word after the last) of each text."""
    total, removed, kept, done = [], [], [], 0
    for part in slices(texts):
        bounds, words = split_words(part)
        asked = ranges.slice(done, len(part))
        done += len(part)
        owner = np.repeat(np.arange(len(part)), pc.list_value_length(asked).fill_null(0).to_numpy(zero_copy_only=False))
        flat = asked.flatten()
        change = np.zeros(len(words) + 1, np.int64)
        for column, sign in (("first", 1), ("last", -1)):
            np.add.at(change, np.minimum(bounds[owner] + flat.field(column).to_numpy(), bounds[owner + 1]), sign)
        keep = np.cumsum(change)[:-1] == 0
        left = np.concatenate([[0], np.cumsum(keep)])[bounds]
        total.append(np.diff(bounds))
        removed.append(np.diff(bounds) - np.diff(left))
        kept.append(joined(left, words.filter(pa.array(keep))))
    columns = [pa.array(np.concatenate([*x, []]).astype(np.int64)) for x in (total, removed)]
    return pa.StructArray.from_arrays([*columns, pa.concat_arrays([pa.array([], pa.string()), *kept])], ["n_words", "n_removed", "kept"])


def repeated_ranges(documents: DataFrame, window: int = WINDOW, rounds: int = ROUNDS) -> DataFrame:
    """``doc_id``, ``text_key`` and ``ranges``: the word ranges of each text that
    are covered by windows which also start in a document with a smaller id.

    ``documents`` has ``doc_id``, ``text`` and ``text_key``, which tells apart
    texts that share an id."""
    blocks = stored(
        documents.select("doc_id", "text_key", F.explode(_blocks(window, rounds)("text")).alias("block")).select(
            "doc_id", "text_key", "block.*"
        ),
        "repeat-blocks",
    )
    shared = (
        blocks.groupBy("symbol")
        .agg(
            F.min("doc_id").alias("least"),
            F.max("doc_id").alias("most"),
            (F.min("content") != F.max("content")).alias("varied"),
        )
        .where("least < most")
        .select("symbol", "varied")
    )
    blocks = stored(blocks.join(shared, "symbol"), "shared-blocks")
    origin = blocks.groupBy("symbol", "content").agg(F.min("doc_id").alias("origin"))
    blocks = blocks.join(origin, ["symbol", "content"])
    copies = blocks.where("doc_id > origin").select(
        "doc_id", "text_key", "first", (F.col("first") + F.col("windows") + window - 1).alias("last")
    )

    edges = (
        blocks.where("doc_id = origin and varied")
        .groupBy("doc_id", "text_key")
        .agg(F.collect_list(F.struct("first", "windows")).alias("asked"))
    )
    singles = stored(
        documents.join(edges, ["doc_id", "text_key"])
        .select("doc_id", "text_key", F.explode(_single_windows(window)("text", "asked")).alias("window"))
        .select("doc_id", "text_key", "window.*"),
        "edge-windows",
    )
    earliest = singles.groupBy("one", "two").agg(F.min("doc_id").alias("origin"), F.max("doc_id").alias("most"))
    repeats = (
        singles.join(earliest.where("origin < most"), ["one", "two"])
        .where("doc_id > origin")
        .select("doc_id", "text_key", "first", (F.col("first") + window).alias("last"))
    )
    return copies.union(repeats).groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))


def without_repeats(documents: DataFrame, window: int = WINDOW, rounds: int = ROUNDS) -> DataFrame:
    """Each document without the passages that an earlier document holds.

    A word goes if some ``window`` consecutive words around it also stand in a
    document with a smaller ``doc_id``; this is judged on the input, not on what
    is left of it.  Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``
    (the words left, joined by single spaces).  NULL and empty texts have no
    words.  Texts with the same ``doc_id`` don't remove each other's words; what
    each shares with earlier documents is removed from it alone.
    """
    bound_batches(documents.sparkSession)
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    ranges = repeated_ranges(texts, window, rounds)
    none = F.array().cast("array<struct<first:int,last:int>>")
    return (
        texts.join(ranges, ["doc_id", "text_key"], "left")
        .select("doc_id", F.arrow_udf(_without, "struct<n_words:bigint,n_removed:bigint,kept:string>")("text", F.coalesce("ranges", none)).alias("left"))
        .select("doc_id", "left.*")
    )


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts of every stored document before and after the removal of
    repeated passages, with a digest of the words kept."""
    left = without_repeats(read_table(spark, tables, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
