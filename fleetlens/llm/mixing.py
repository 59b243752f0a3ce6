"""Mix sources to target weights, by blocks of words.

The documents of a source are dealt to buckets of bounded length by hash.  The
documents of a bucket form one stream of words, cut into blocks of fixed length;
the blocks of a source are numbered through its buckets.  Output shards draw how
many blocks to take from each source from a multinomial distribution over what
is left of the sources' targets.  The n-th block taken from a source is looked
up through a pseudorandom permutation of its blocks, a new one for each pass, so
every block is taken once before any is taken again, and no shard holds a run of
neighbours.  Slots are joined with blocks by number, and sent to the task that
holds the block's bucket, so each text is moved once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.storage import bound_batches, stored
from fleetlens.llm.text import mixed
from fleetlens.sources.trace import read_table

BLOCK_WORDS = 64
SHARD_BLOCKS = 1 << 18
BUCKET_WORDS = 1 << 18
MAX_REPEATS = 3.0
WEIGHTS = (5.0, 2.0, 1.0)
SEED = 17

_WORD = r"[^\x20\x09-\x0D]+"
_SPACE = b" \t\n\x0b\x0c\r"


def targets(sizes: list[int], weights: list[float], max_repeats: float = MAX_REPEATS) -> list[float]:
    """Share the sum of ``sizes`` by weight, none above ``max_repeats`` times its
    own size; what a full source can't take is shared among the others."""
    caps = [size * max_repeats for size in sizes]
    full: set[int] = set()
    while True:
        left = sum(sizes) - sum(caps[i] for i in full)
        weight = sum(w for i, w in enumerate(weights) if i not in full)
        shares = [caps[i] if i in full else left * w / weight for i, w in enumerate(weights)]
        over = {i for i, share in enumerate(shares) if i not in full and share > caps[i]}
        if not over:
            return shares
        full |= over


def shard_draw(quotas: list[int], shard: int, shard_blocks: int = SHARD_BLOCKS, seed: int = SEED) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of each source that earlier shards take, and those that ``shard`` takes.

    The draws of all shards add up to ``quotas``.  The shards are halved until one
    is left, and each half draws its share of what the two hold together, so a
    shard's draw is found without those of the others."""
    left = np.array(quotas, np.int64)
    before, low, high = np.zeros_like(left), 0, math.ceil(left.sum() / shard_blocks)
    while high - low > 1:
        middle = (low + high) // 2
        size, rng = (middle - low) * shard_blocks, np.random.default_rng([seed, low, high])
        counts = np.zeros_like(left)
        while size > counts.sum():
            rest = left - counts
            counts += np.minimum(rng.multinomial(size - counts.sum(), rest / rest.sum()), rest)
        if shard < middle:
            left, high = counts, middle
        else:
            before, left, low = before + counts, left - counts, middle
    return before, left


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Image of each ``index`` under the permutation of ``0 .. size - 1`` chosen
    by ``key``: a four-round Feistel network on the next larger power of four,
    applied again while it leads outside."""
    half = np.maximum(1, np.ceil(np.log2(np.maximum(size, 2)) / 2)).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    value, out = index.astype(np.uint64), np.ones(len(index), bool)
    while out.any():
        left, right, h, m = value[out] >> half[out], value[out] & mask[out], half[out], mask[out]
        for turn in range(4):
            left, right = right, left ^ (mixed(right + mixed(key[out].astype(np.uint64) + np.uint64(turn))) & m)
        value[out] = left << h | right
        out = value >= size.astype(np.uint64)
    return value.astype(np.int64)


def _slots(batches: Iterator[pa.RecordBatch], quotas: list[int], blocks: list[int], shard_blocks: int, seed: int) -> Iterator[pa.RecordBatch]:
    """The slots of each shard in ``id``, in random order, with the blocks they take."""
    for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
        before, counts = shard_draw(quotas, shard, shard_blocks, seed)
        number = np.repeat(np.arange(len(counts)), counts)
        index = np.arange(len(number)) + np.repeat(before - np.cumsum(counts) + counts, counts)
        size = np.array(blocks, np.int64)[number]
        turn = index // size
        block = permuted(index % size, size, mixed((number * 1_000_003 + turn).astype(np.uint64)) + np.uint64(seed))
        slot = np.random.default_rng([seed, shard]).permutation(len(number))
        yield pa.RecordBatch.from_pydict(
            {"shard": np.full(len(number), shard), "slot": slot, "number": number.astype(np.int32), "block": block, "turn": turn}
        )


class _Bucket:
    """The documents of a bucket as one stream of words, cut into pieces where a
    block or a document ends.

    ``rows`` are the documents' places in the table, in stream order, and
    ``starts`` the first word of each.  Piece ``i`` has the words ``first[i]`` to
    ``last[i]`` of the stream, lies in document ``document[i]`` and block
    ``block[i]``, and includes the white space around it."""

    def __init__(self, documents: pa.Table, block_words: int):
        self.rows = np.lexsort([documents["length"].to_numpy(), documents["order"].to_numpy()])
        texts = pc.struct_field(documents["document"].combine_chunks(), "text").cast(pa.large_binary())
        texts = pc.fill_null(texts, b"").take(pa.array(self.rows))
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        self.data = memoryview(data or b"")
        letters = np.frombuffer(self.data, np.uint8)
        begins = ~np.isin(letters, np.frombuffer(_SPACE, np.uint8))
        inner = begins[1:] & begins[:-1]
        inner[ends[(ends > 0) & (ends < len(letters))] - 1] = False
        begins[1:] &= ~inner
        words = np.flatnonzero(begins)
        bounds = np.searchsorted(words, ends)
        self.starts, self.sizes = bounds[:-1], np.diff(bounds)
        self.first = np.union1d(np.arange(0, len(words), block_words), self.starts[self.sizes > 0])
        self.last = np.append(self.first[1:], len(words))
        self.document = np.searchsorted(self.starts, self.first, "right") - 1
        self.block = self.first // block_words
        opens, closes = self.first == self.starts[self.document], self.last == bounds[self.document + 1]
        self.begin = np.where(opens, ends[self.document], words[self.first])
        self.end = np.where(closes, ends[self.document + 1], np.append(words, len(letters))[self.last])

    def piece(self, i: int) -> bytes:
        return bytes(self.data[self.begin[i] : self.end[i]])


def _packed(documents: pa.Table, slots: pa.Table, block_words: int) -> pa.Table:
    """The block of each slot: its text, and the documents that it comes from."""
    texts, parts = [], []
    if len(slots):
        bucket = _Bucket(documents, block_words)
        edges = np.flatnonzero(np.diff(bucket.block, prepend=-1, append=-1)).tolist()
        for low, high in zip(edges, edges[1:]):
            texts.append(b" ".join(bucket.piece(i).strip(_SPACE) for i in range(low, high)))
            parts.append([
                {"start": start, "words": words}
                for start, words in zip(bucket.starts[bucket.document[low:high]].tolist(), (bucket.last - bucket.first)[low:high].tolist())
            ])
    place = slots["place"]
    kind = pa.list_(pa.struct([("start", pa.int64()), ("words", pa.int64())]))
    return slots.select(["shard", "slot", "number", "bucket", "turn"]).append_column(
        "text", pa.array(texts, pa.binary()).cast(pa.string()).take(place)
    ).append_column("parts", pa.array(parts, kind).take(place))


def _mixed_rows(documents: pa.Table, slots: pa.Table, block_words: int) -> pa.Table:
    """Each document once for every pass whose slots take words of it."""
    rows, texts = [], []
    if len(slots):
        bucket = _Bucket(documents, block_words)
        place, turn = slots["place"].to_numpy(), slots["turn"].to_numpy()
        for one in np.unique(turn):
            pieces = np.flatnonzero(np.isin(bucket.block, place[turn == one]))
            edges = np.flatnonzero(np.diff(bucket.document[pieces], prepend=-1, append=-1)).tolist()
            for low, high in zip(edges, edges[1:]):
                taken = pieces[low:high]
                text, document = b"".join(map(bucket.piece, taken)), bucket.document[taken[0]]
                whole = (bucket.last - bucket.first)[taken].sum() == bucket.sizes[document]
                rows.append(bucket.rows[document])
                texts.append(text if whole else text.strip(_SPACE))
    document = documents["document"].combine_chunks().take(pa.array(rows, pa.int64()))
    return pa.table({"document": document, "mixed_text": pa.array(texts, pa.binary()).cast(pa.string())})


class Mixture:
    """The plan of a mix: ``counts``, ``sources`` and ``slots``.

    ``documents`` needs ``doc_id``, ``text`` and ``source``.  ``weights`` repeat
    over the sources in code-point order, NULL last.  The driver holds a few
    numbers for each source; rows, buckets and shards stay on the executors.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: tuple[float, ...] = WEIGHTS,
        block_words: int = BLOCK_WORDS,
        shard_blocks: int = SHARD_BLOCKS,
        bucket_words: int = BUCKET_WORDS,
        seed: int = SEED,
    ):
        self.spark, self.documents, self.block_words = documents.sparkSession, documents, block_words
        self.shard_blocks, self.seed = shard_blocks, seed
        bound_batches(self.spark)
        size = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("bigint")
        counts = stored(documents.select("doc_id", "source", size.alias("size"), *self._order()), "word-counts")
        found = sorted(
            counts.groupBy("source").agg(F.sum("size").alias("size")).collect(),
            key=lambda r: (r["source"] is None, r["source"] or ""),
        )
        sizes = [r["size"] for r in found]
        shares = targets(sizes, [weights[i % len(weights)] for i in range(len(found))]) if sum(sizes) else [0.0] * len(sizes)
        self.sources = self.spark.createDataFrame(
            [(i, r["source"], r["size"], float(t), math.ceil(r["size"] / bucket_words) or 1) for i, (r, t) in enumerate(zip(found, shares))],
            "number int, source string, source_size bigint, target double, buckets bigint",
        )
        #: Every document's word count and bucket, without its text.
        self.counts = self._in_buckets(counts, F.col("source"))
        blocks = F.ceil(F.sum("size") / block_words).alias("blocks")
        self.buckets = self.counts.groupBy("number", "bucket").agg(blocks)
        held = {r["number"]: r["blocks"] for r in self.buckets.groupBy("number").agg(F.sum("blocks").alias("blocks")).collect()}
        self.blocks = [held[i] for i in range(len(found))]
        # The last block of a bucket may be short, so blocks are counted at their mean length.
        self.quotas = [round(t * n / size) if size else 0 for t, n, size in zip(shares, self.blocks, sizes)]

    @staticmethod
    def _order() -> list:
        """What the documents of a bucket are sorted by; only equal rows tie."""
        return [F.xxhash64("doc_id", "text").alias("order"), F.coalesce(F.octet_length("text"), F.lit(0)).alias("length")]

    def _in_buckets(self, rows: DataFrame, source) -> DataFrame:
        sources = self.sources.withColumnRenamed("source", "name")
        return rows.join(F.broadcast(sources), source.eqNullSafe(F.col("name"))).withColumn("bucket", F.expr("pmod(order, buckets)")).drop("name")

    @cached_property
    def slots(self) -> DataFrame:
        """One row per output slot: ``shard``, ``slot`` (its place in the shard),
        ``turn`` (how often its block was taken before), and where the block lies:
        source ``number``, ``bucket`` and ``place`` in the bucket."""
        draw = partial(_slots, quotas=self.quotas, blocks=self.blocks, shard_blocks=self.shard_blocks, seed=self.seed)
        shards = self.spark.range(math.ceil(sum(self.quotas) / self.shard_blocks))
        slots = shards.mapInArrow(draw, "shard bigint, slot bigint, number int, block bigint, turn bigint")
        before = F.sum("blocks").over(Window.partitionBy("number").orderBy("bucket")) - F.col("blocks")
        places = self.buckets.where("blocks > 0").withColumn("before", before).select(
            "number", "bucket", "before", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("place")
        )
        blocks = places.select("number", "bucket", "place", (F.col("before") + F.col("place")).alias("block"))
        # Both sides grow with the corpus, though the plan of the slots looks small: never broadcast them.
        return slots.hint("merge").join(blocks, ["number", "block"]).drop("block")

    def _at_buckets(self, documents: DataFrame, work: Callable, schema: str) -> DataFrame:
        """Apply ``work`` to the documents of each bucket and the slots that take from it."""
        rows = documents.select(F.struct("*").alias("document"), *self._order())
        rows = self._in_buckets(rows, F.col("document.source")).select("number", "bucket", "order", "length", "document")
        words = self.block_words

        def of_bucket(documents: pa.Table, slots: pa.Table) -> pa.Table:
            return work(documents, slots, words)

        return rows.groupBy("number", "bucket").cogroup(self.slots.groupBy("number", "bucket")).applyInArrow(of_bucket, schema)

    def packed(self) -> DataFrame:
        """The mix itself: one row per ``shard`` and ``slot`` with the ``text`` of
        its block, beside ``number``, ``bucket``, ``turn`` and ``parts``.

        ``parts`` are the documents in the block: ``start``, the document's first
        word in its bucket, and ``words``, how many of its words the block holds."""
        return self._at_buckets(
            self.documents.select("doc_id", "text", "source"),
            _packed,
            "shard bigint, slot bigint, number int, bucket bigint, turn bigint, text string, parts array<struct<start:bigint,words:bigint>>",
        )

    def mixed_rows(self) -> DataFrame:
        """The same mix by document: ``document`` and ``mixed_text``, the words
        that one pass takes of it."""
        kind = self.documents.select(F.struct("*").alias("document")).schema.add("mixed_text", "string")
        return self._at_buckets(self.documents, _mixed_rows, kind)


def mixed_blocks(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """The mix as blocks of equal length: ``shard``, ``slot``, ``source`` and ``text``.

    Order by ``shard`` and ``slot`` for the mixed stream.  The last block of a
    bucket may be shorter.
    """
    mix = Mixture(documents, weights)
    return mix.packed().join(F.broadcast(mix.sources), "number").select("shard", "slot", "source", "text")


def mixed_documents(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """The mix as rows with the columns of ``documents``.

    A document appears once for each pass that takes words of it, with the words
    of the blocks taken; a pass that takes it whole gives its text unchanged.
    ``n_chars``, where there is one, follows the text.  Documents without words
    and those whose blocks are not drawn do not appear.  Equal rows are mixed as
    separate documents.
    """
    changed = {"text": F.col("mixed_text"), "n_chars": F.length("mixed_text")}
    return Mixture(documents, weights).mixed_rows().select(
        *(changed.get(f.name, F.col("document").getField(f.name)).cast(f.dataType).alias(f.name) for f in documents.schema)
    )


def mixture_report(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix of all stored documents takes from each, beside its
    source's size and target."""
    mix = Mixture(read_table(spark, tables, "documents").select("doc_id", "text", "source"))
    packed = stored(mix.packed(), "mixed-blocks")
    taken = packed.select("number", "bucket", F.explode("parts").alias("part")).groupBy("number", "bucket", "part.start").agg(F.sum("part.words").alias("taken"))
    earlier = Window.partitionBy("number", "bucket").orderBy("order", "length").rowsBetween(Window.unboundedPreceding, -1)
    placed = mix.counts.withColumn("start", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    words = F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0)
    return placed.join(taken, ["number", "bucket", "start"], "left").select(
        "doc_id", "size", "source_size", "target", words.cast("bigint").alias("taken")
    )
