"""Near-duplicate documents by SimHash fingerprints and covering-code anchors.

A 64-bit fingerprint is cut into three parts.  If two fingerprints differ in
at most 4 bits (5 would do), one part differs in at most one bit.  The anchors
of a part are the 4,096 words of the perfect binary Golay code of length 23:
every value lies within 3 bits (the covering radius) of exactly one of them,
its home.  A fingerprint visits every anchor within 4 bits (radius plus one),
about 5 for each part, so it also visits the home of every partner.
Fingerprints are compared only with those that visit the same anchor.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components
from fleetlens.llm.storage import bound_batches, stored
from fleetlens.llm.text import LOWER, joined, slices, split_words, translated
from fleetlens.sources.trace import read_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
MAX_GROUP = 50_000

# First bit and number of bits of each part.
PARTS = ((0, 22), (22, 21), (43, 21))
# Generator polynomial of the Golay code, x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GOLAY, GOLAY_BITS, GOLAY_CHECKS, GOLAY_RADIUS = 0b101011100011, 23, 11, 3

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def simhash(texts: pa.Array, shingle: int) -> np.ndarray:
    """Fingerprint of each text: bit i is 1 if it is 1 in over half the shingle hashes."""
    prints = []
    for part in slices(texts):
        bounds, words = split_words(translated(part, LOWER))
        lengths = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        data = joined(np.array([0, len(words)]), words)[0].as_py().encode()
        starts = np.cumsum(lengths + 1) - lengths - 1
        document = np.repeat(np.arange(len(part)), np.diff(bounds))
        first, end = np.arange(len(words)), bounds[1:][document]
        begins = (first + shingle <= end) | (first == bounds[:-1][document])
        last = np.minimum(first + shingle, end)[begins] - 1
        hashed = xxhash.xxh64_intdigest
        hashes = np.array(
            [hashed(data[a:b], HASH_SEED) for a, b in zip(starts[begins].tolist(), (starts + lengths)[last].tolist())],
            np.uint64,
        )
        octets = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
        edges = np.searchsorted(document[begins], np.arange(len(part) + 1)).tolist()
        ones = np.zeros((len(part), 64), np.int64)
        for i, (a, b) in enumerate(zip(edges, edges[1:])):
            if b > a:
                ones[i] = (np.bincount(octets[a:b].ravel(), minlength=2048).reshape(8, 256) @ _BITS).ravel()
        majority = ones * 2 > np.diff(edges)[:, None]
        prints.append(np.packbits(majority, axis=1, bitorder="little").view(np.int64).ravel())
    return np.concatenate([*prints, np.empty(0, np.int64)])


def fingerprint(text: str | F.Column, shingle: int = SHINGLE_WORDS) -> F.Column:
    """SimHash of a text column as a signed 64-bit number; 0 for texts without words."""
    return F.arrow_udf(lambda texts: pa.array(simhash(texts, shingle)), "bigint")(text)


@cache
def _golay() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of all 23-bit values, and the error patterns of up to 4 bits by remainder."""
    remainders = np.arange(1 << GOLAY_BITS, dtype=np.int32)
    for bit in range(GOLAY_BITS - 1, GOLAY_CHECKS - 1, -1):
        remainders ^= (remainders >> bit & 1) * (GOLAY << (bit - GOLAY_CHECKS))
    errors = np.array(
        [sum(1 << b for b in bits) for n in range(GOLAY_RADIUS + 2) for bits in combinations(range(GOLAY_BITS), n)]
    )
    errors = errors[np.argsort(remainders[errors], kind="stable")]
    return remainders.astype(np.int16), errors, np.searchsorted(remainders[errors], np.arange((1 << GOLAY_CHECKS) + 1))


def _anchors(prints: pa.Array) -> pa.Array:
    """Anchors that each fingerprint visits: part x 4096 + number of the code word."""
    remainders, errors, edges = _golay()
    values = prints.to_numpy(zero_copy_only=False).view(np.uint64)
    visits, owner = [], []
    for number, (shift, bits) in enumerate(PARTS):
        part = (values >> np.uint64(shift)).astype(np.int64) & ((1 << bits) - 1)
        rest = remainders[part]
        count = edges[rest + 1] - edges[rest]
        own = np.repeat(np.arange(len(part)), count)
        error = errors[np.arange(len(own)) - np.repeat(np.cumsum(count) - count, count) + edges[rest][own]]
        visits.append((number << 12) + ((part[own] ^ error) >> GOLAY_CHECKS))
        owner.append(own)
    owner, visits = np.concatenate(owner), np.concatenate(visits)
    order = np.argsort(owner, kind="stable")
    bounds = np.searchsorted(owner[order], np.arange(len(values) + 1))
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(visits[order], pa.int32()))


def near_links(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within ``distance`` bits that connect all that such links connect.

    Groups are grown from one member at a time and members leave the search
    once reached, so a dense group of n gives n - 1 links and not n squared.
    """
    width = max(1, 4_000_000 // max(1, len(prints)))
    linked = np.zeros(len(prints), bool)
    for i in range(0, len(prints), width):
        near = np.bitwise_count(prints[i : i + width, None] ^ prints) <= distance
        linked[i : i + width] = near.sum(axis=1) > 1
    rest, found = prints[linked], []
    while len(rest):
        frontier, rest = rest[:1], rest[1:]
        while len(frontier) and len(rest):
            near = np.bitwise_count(frontier[:64, None] ^ rest) <= distance
            reached = near.any(axis=0)
            found.append((frontier[near.argmax(axis=0)[reached]], rest[reached]))
            frontier, rest = np.concatenate([frontier[64:], rest[reached]]), rest[~reached]
    empty = np.empty(0, np.uint64)
    return np.concatenate([empty, *(a for a, _ in found)]), np.concatenate([empty, *(b for _, b in found)])


def fingerprint_links(prints: DataFrame, distance: int = MAX_DISTANCE, max_group: int = MAX_GROUP) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints of the column ``print``
    that differ in at most ``distance`` bits, enough to connect every group.

    An anchor with more than ``max_group`` visitors is dealt out: its visitors
    form tiles so that each two of them still meet in one, and no task holds
    more than about twice ``max_group``.
    """
    if not 0 <= distance <= 5:
        raise ValueError("three parts cover distances up to 5 bits")
    visits = prints.select("print", F.explode(F.arrow_udf(_anchors, "array<int>")("print")).alias("anchor"))
    sizes = visits.groupBy("anchor").agg(F.ceil(F.count("*") / max_group).cast("int").alias("cuts"))
    tiles = (
        visits.join(F.broadcast(sizes), "anchor")  # at most 3 x 4096 rows
        .withColumn("cut", F.pmod(F.xxhash64("print"), "cuts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
        .select("anchor", F.least("cut", "other").alias("low"), F.greatest("cut", "other").alias("high"), "print")
    )

    def compare(group: pa.Table) -> pa.Table:
        a, b = near_links(group["print"].to_numpy().view(np.uint64), distance)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return tiles.groupBy("anchor", "low", "high").applyInArrow(compare, "a bigint, b bigint").distinct()


def _row_key() -> F.Column:
    """Tells rows apart that share a ``doc_id`` or have none."""
    return F.xxhash64("doc_id", "text")


def _grouped(documents: DataFrame, shingle: int, distance: int) -> tuple[DataFrame, DataFrame]:
    """``doc_id``, ``row_key`` and ``print`` of every row; and for each ``print``
    its ``component``, its smallest ``doc_id`` and its first row, NULL ids last."""
    bound_batches(documents.sparkSession)
    marked = stored(
        documents.select("doc_id", _row_key().alias("row_key"), fingerprint("text", shingle).alias("print")), "fingerprints"
    )
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    distinct = marked.groupBy("print").agg(F.min("doc_id").alias("first_doc"), F.min(row).alias("first_row"))
    groups = connected_components(fingerprint_links(distinct, distance))
    reached = distinct.join(groups, distinct["print"] == groups["node"], "left").select(
        "print", "first_doc", "first_row", F.coalesce("component", "print").alias("component")
    )
    return marked, reached


def near_duplicate_groups(
    documents: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """``doc_id``, ``print`` and ``component_id`` of every row of ``documents``.

    ``component_id`` is the smallest ``doc_id`` reachable over fingerprints that
    differ in at most ``distance`` bits.  Only distinct fingerprints are
    compared, so copies cost nothing.  NULL, empty and blank texts have
    fingerprint 0 and link like any other; repeated rows get equal results.
    """
    marked, reached = _grouped(documents, shingle, distance)
    least = reached.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    return marked.drop("row_key").join(reached.join(least, "component").select("print", "component_id"), "print")


def without_near_duplicates(
    documents: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest ``doc_id``.

    A document without ``doc_id`` stays only if no other of its group has one.
    Different texts under one ``doc_id`` are judged as separate documents.
    """
    _, reached = _grouped(documents, shingle, distance)
    kept = reached.groupBy("component").agg(F.min("first_row").alias("kept")).select("kept.doc_id", "kept.row_key")
    rows = documents.select(F.struct("*").alias("document"), F.col("doc_id").alias("id"), _row_key().alias("key"))
    same = (F.col("key") == F.col("row_key")) & F.col("id").eqNullSafe(F.col("doc_id"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["id", "key"]).select("document.*")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and group of every stored document."""
    groups = near_duplicate_groups(read_table(spark, tables, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
