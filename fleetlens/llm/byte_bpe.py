"""Byte-level BPE encoding and decoding with a published vocabulary.

Texts are cut into chunks (words with the space before them, numbers, signs, white
space), and merges never cross a chunk.  All chunks that a slice of texts adds are
merged together: an index maps the rank of each pair of neighbouring tokens to all
the places where it stands, the ranks that occur are applied from the lowest up,
and each merge enters the new pairs it makes at their own ranks.  A step takes a band of
ranks at once, but of each chunk only the lowest.  A Python worker remembers
what it has encoded, up to a fixed size, so frequent words are merged once.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.storage import bound_batches
from fleetlens.llm.text import slices
from fleetlens.sources.trace import read_table

TOKENIZER = "byte_bpe_50k.json"

# How byte-level vocabularies of this family part text into chunks.
CHUNK = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# White space and what follows it.  No chunk reaches from one such unit into the
# next, unless one ends in white space beyond ASCII.
UNIT = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
OTHER_SPACE = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")

KNOWN_BYTES = 128 << 20  # size of the units that a Python worker remembers before it starts anew
UNIT_BYTES = 200  # what a unit takes beside its characters
NONE = -1
NEVER = 1 << 40  # rank of pairs that do not merge
PAIR = 1 << 32
BAND = 512


def byte_names() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files:
    itself where it has a visible form, else one of those from 256 up."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _distinct(places: np.ndarray) -> np.ndarray:
    places = np.sort(places)
    return places[np.append(True, places[1:] != places[:-1])] if len(places) else places


class ByteBpe:
    """A vocabulary file of the tokenizers library: byte-level BPE without normalizer."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model, split = settings["model"], settings["pre_tokenizer"]
        if model["type"] != "BPE" or settings["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"]:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocabulary, names = model["vocab"], byte_names()
        self.of_byte = np.zeros(256, np.int64)
        self.of_byte[list(names.values())] = [vocabulary[name] for name in names]
        self.added = {token["content"]: token["id"] for token in settings["added_tokens"]}
        self.added_pattern = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")")
        pairs, merges = [], []
        made = set(self.of_byte.tolist())
        for merge in model["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocabulary[left], vocabulary[right]
            if not made.issuperset(pair):
                raise ValueError(f"{path} merges {left} and {right} before making them")
            made.add(vocabulary[left + right])
            pairs.append(pair[0] * PAIR + pair[1])
            merges.append(vocabulary[left + right])
        self.merges = np.array(merges)  # merged token by rank
        self.ranks = np.argsort(pairs)
        self.pairs = np.array(pairs)[self.ranks]
        table = [b""] * (max([*vocabulary.values(), *self.added.values()]) + 1)
        for token, number in vocabulary.items():
            table[number] = bytes(names[c] for c in token)
        for token, number in self.added.items():
            table[number] = token.encode()
        self.bytes_of = pa.array(table, pa.binary())
        self.known: dict[str, bytes] = {}
        self.room = KNOWN_BYTES

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank at which each pair of tokens merges, ``NEVER`` for others."""
        pair = left * PAIR + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], NEVER)

    def merged(self, chunks: list[str]) -> list[bytes]:
        """Token ids of each chunk, as little-endian 32-bit integers."""
        texts = [chunk.encode() for chunk in chunks]
        sizes = np.array([len(text) for text in texts])
        ends = np.cumsum(sizes)
        chunk = np.repeat(np.arange(len(texts)), sizes)
        # Neighbours of each place; the place past the last holds no token and stands for none.
        none = len(chunk)
        tokens = np.append(self.of_byte[np.frombuffer(b"".join(texts), np.uint8)], NONE)
        after, before = np.arange(1, none + 2), np.arange(-1, none)
        after[ends - 1], before[ends - sizes], after[none] = none, none, none
        rank = self._rank_of(tokens, tokens[after])
        # The index: places of the pairs that merge, in lists by rank, BAND ranks to a list.
        index: list[list[np.ndarray]] = [[] for _ in range(len(self.merges) // BAND + 1)]

        def enter(places: np.ndarray) -> None:
            places = places[rank[places] != NEVER]
            places = places[np.argsort(rank[places], kind="stable")]
            bands, first = np.unique(rank[places] // BAND, return_index=True)
            for band, group in zip(bands.tolist(), np.split(places, first[1:])):
                index[band].append(group)

        enter(np.arange(none))
        lowest = np.full(len(texts), NEVER)
        for band, lists in enumerate(index):
            while lists:
                places = _distinct(np.concatenate(lists))
                places = places[rank[places] // BAND == band]  # others have changed since they were entered
                own = chunk[places]
                np.minimum.at(lowest, own, rank[places])
                turn = rank[places] == lowest[own]
                lowest[own] = NEVER
                lists[:] = [places[~turn]] if not turn.all() else []
                left = places[turn]
                # Of equal tokens in a row, the first two merge, then the next two.
                row = np.flatnonzero(np.append(True, after[left[:-1]] != left[1:])) if len(left) else left
                left = left[(np.arange(len(left)) - np.repeat(row, np.diff(np.append(row, len(left))))) % 2 == 0]
                right = after[left]
                tokens[left], tokens[right], rank[right] = self.merges[rank[left]], NONE, NEVER
                after[left] = after[right]
                before[after[left]] = left
                before[none] = none
                changed = _distinct(np.concatenate([left, before[left]]))
                rank[changed] = self._rank_of(tokens[changed], tokens[after[changed]])
                enter(changed)
        found = tokens[:-1]
        kept = np.concatenate([[0], np.cumsum(found != NONE)[ends - 1] * 4]).tolist()
        ids = found[found != NONE].astype("<u4").tobytes()
        return [ids[a:b] for a, b in zip(kept, kept[1:])]

    def _learn(self, units: list[str]) -> None:
        """Enter the ids of ``units`` into ``known``."""
        chunks = [CHUNK.findall(unit) for unit in units]
        known = self.known
        distinct = list({chunk for found in chunks for chunk in found if chunk not in known})
        if distinct:
            known.update(zip(distinct, self.merged(distinct)))
        known.update([(unit, b"".join([known[chunk] for chunk in found])) for unit, found in zip(units, chunks)])
        units = units + distinct
        self.room -= sum(map(len, units)) * 4 + len(units) * UNIT_BYTES

    def _pieces(self, texts: list[str]) -> Iterator[tuple[int, list[str] | bytes]]:
        """Each text's number with its next units, or with the id of an added token."""
        for number, text in enumerate(texts):
            for turn, part in enumerate(self.added_pattern.split(text)):
                if turn % 2:
                    yield number, np.uint32(self.added[part]).tobytes()
                elif OTHER_SPACE.search(part):
                    yield number, [part]
                else:
                    yield number, UNIT.findall(part)

    def _ids(self, texts: list[str]) -> list[bytes]:
        if self.room < 0:
            self.known, self.room = {}, KNOWN_BYTES
        pieces, known = list(self._pieces(texts)), self.known
        new = set().union(*(units for _, units in pieces if isinstance(units, list))).difference(known)
        if new:
            self._learn(list(new))
        ids = [[] for _ in texts]
        for number, units in pieces:
            ids[number].append(units if isinstance(units, bytes) else b"".join(map(known.__getitem__, units)))
        return [b"".join(own) for own in ids]

    def encode(self, texts: pa.Array) -> pa.Array:
        """A list of token ids for each text; strings of added tokens become their ids."""
        lists = []
        for part in slices(texts):
            ids = self._ids(part.to_pylist())
            counts = np.cumsum([0, *(len(own) // 4 for own in ids)])
            tokens = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            lists.append(pa.ListArray.from_arrays(pa.array(counts, pa.int32()), tokens))
        return pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int32()))

    def decode(self, tokens: pa.Array) -> pa.Array:
        """The text of each list of ids; bytes that are no UTF-8 become replacement characters."""
        bounds = tokens.offsets.to_numpy()
        parts = self.bytes_of.take(tokens.flatten())
        ends = np.frombuffer(parts.buffers()[1], np.int32)[: len(parts) + 1][bounds - bounds[0]]
        data = memoryview(parts.buffers()[2] or b"")
        return pa.array([str(data[a:b], "utf-8", "replace") for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.string())


@cache
def _tokenizer(path: str) -> ByteBpe:
    return ByteBpe(path)


def encoded(text: Column | str, tokenizer: str) -> Column:
    """Token ids of ``text``, which is read as empty where NULL.

    ``tokenizer`` is the path of a vocabulary file that every executor can read."""
    encode = F.arrow_udf(lambda texts: _tokenizer(tokenizer).encode(texts), "array<int>")
    # The optimizer copies a deterministic column into each place that reads it, and would encode once for each.
    return encode.asNondeterministic()(text)


def decoded(tokens: Column | str, tokenizer: str) -> Column:
    """The text that a list of token ids stands for."""
    return F.arrow_udf(lambda ids: _tokenizer(tokenizer).decode(ids), "string")(tokens)


def _ids_digest(tokens: pa.Array) -> pa.Array:
    data = memoryview(tokens.flatten().to_numpy().astype("<u4")).cast("B")
    bounds = ((tokens.offsets.to_numpy().astype(np.int64) - tokens.offsets[0].as_py()) * 4).tolist()
    return pa.array([hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(bounds, bounds[1:])], pa.string())


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them, for every
    stored document, with the vocabulary in ``$TOKENIZER_DIR``."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    bound_batches(spark)
    documents = read_table(spark, tables, "documents")
    return documents.select("doc_id", encoded("text", tokenizer).alias("tokens")).select(
        "doc_id",
        F.size("tokens").cast("bigint").alias("n_tokens"),
        F.arrow_udf(_ids_digest, "string")("tokens").alias("ids_sha256"),
        F.sha2(decoded("tokens", tokenizer), 256).alias("decoded_sha256"),
    )
