"""Token-id files: tokenized documents as Parquet, made for selective reads.

Rows are written in ascending ``doc_id`` order.  Token ids are a list column
with dictionary encoding (16 bits or less an id), numbers are delta encoded,
row groups and pages are small enough for their statistics and page indexes to
lead a reader to a range of documents, and positions can be read without
touching the tokens.
"""

from __future__ import annotations

import os
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.storage import bound_batches
from fleetlens.llm.text import slices
from fleetlens.session import fresh_work_path
from fleetlens.sources.trace import read_table

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SLICE_BYTES = 4 << 20
ENCODED_AT_ONCE = 20_000
MAX_KNOWN_CHUNKS = 200_000

# Layout of the files: format version 2 has delta encodings; pages of at most
# 1,000 rows keep the page index fine enough to skip most of a row group.
FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#offset": "false",
    "parquet.block.size": str(32 << 20),
    "parquet.page.row.count.limit": "1000",
    "maxRecordsPerFile": "0",
}

# Stands between chunks while many of them are encoded as one text.
_MARK = "\ue000"
# Ends the last token of each word in vocabularies that mark word ends.
_WORD_END = "</w>"
_WORD_THEN_STOP = r"([a-zA-Z])([.,]+[ \n])"


class ChunkEncoder:
    """Encodes texts by way of their distinct chunks between white space.

    White space only separates words for this kind of tokenizer, so the ids of
    a text are those of its chunks in turn.  Each distinct chunk is encoded
    once and remembered, up to ``MAX_KNOWN_CHUNKS``.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.mark = self._ids([_MARK])[0]
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(_WORD_END)]] = True
        if self._ids(["a\n\t b"])[0].tolist() != np.concatenate(self._ids(["a", "b"])).tolist():
            raise ValueError(f"{path} gives white space tokens of its own")
        self.chunks = pa.array([], pa.string())
        self.ids = pa.array([], pa.list_(pa.int32()))

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.int32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encoded(self, chunks: pa.Array) -> pa.Array:
        """Ids of each chunk; many are encoded as one text and told apart afterwards."""
        texts = chunks.to_pylist()
        if pc.all(pc.utf8_is_alpha(chunks)).as_py():  # single words, so each has one id that ends a word
            ids = self._ids([" ".join(texts)])[0]
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(texts):
                return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids))
        ids = self._ids([f" {_MARK} ".join([*texts, ""])])[0]
        size = len(self.mark)
        marked = np.ones(max(0, len(ids) - size + 1), bool)
        for k, value in enumerate(self.mark):
            marked &= ids[k : len(marked) + k] == value
        ends = np.flatnonzero(marked)
        if len(ends) != len(texts):  # a chunk holds the mark itself
            return pa.array(self._ids(texts), pa.list_(pa.int32()))
        keep = np.ones(len(ids), bool)
        for k in range(size):
            keep[ends + k] = False
        bounds = np.concatenate([[0], ends - size * np.arange(len(ends))])
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids[keep]))

    def __call__(self, texts: pa.Array) -> pa.Array:
        """A list of token ids for each text, without an end id."""
        apart = pc.replace_substring_regex(texts, _WORD_THEN_STOP, r"\1 \2")
        lists = pc.ascii_split_whitespace(apart)
        coded = lists.flatten().dictionary_encode()
        distinct = coded.dictionary
        place = pc.index_in(distinct, value_set=self.chunks)
        new = distinct.filter(pc.is_null(place))
        single = pc.utf8_is_alpha(new)
        parts = [group.slice(i, ENCODED_AT_ONCE) for group in (new.filter(single), new.filter(pc.invert(single))) for i in range(0, len(group), ENCODED_AT_ONCE)]
        new = pa.concat_arrays([new.slice(0, 0), *parts])
        fresh = pa.concat_arrays([self.ids.slice(0, 0), *map(self._encoded, parts)])
        known = pa.concat_arrays([self.ids, fresh])
        at = place.fill_null(-1).to_numpy(zero_copy_only=False).copy()
        at[at < 0] = len(self.ids) + pc.index_in(distinct.filter(pc.is_null(place)), value_set=new).to_numpy()
        ids = known.take(pa.array(at[coded.indices.to_numpy()]))
        room = MAX_KNOWN_CHUNKS - len(self.chunks)
        if room > 0:
            self.chunks = pa.concat_arrays([self.chunks, new.slice(0, room)])
            self.ids = pa.concat_arrays([self.ids, fresh.slice(0, room)])
        bounds = ids.offsets.to_numpy()[lists.offsets.to_numpy()]
        return pa.ListArray.from_arrays(pa.array(bounds), ids.flatten())


@cache
def _encoder(path: str) -> ChunkEncoder:
    return ChunkEncoder(path)


def _with_end(ids: pa.Array, end_id: int) -> pa.Array:
    counts = np.diff(ids.offsets.to_numpy()) + 1
    bounds = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    tokens = np.full(bounds[-1], end_id, np.int32)
    own = np.ones(len(tokens), bool)
    own[bounds[1:] - 1] = False
    tokens[own] = ids.flatten().to_numpy()
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(tokens))


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Tokenize ``text`` and write ``doc_id``, ``offset``, ``n_tokens`` and ``tokens`` to ``path``.

    ``tokenizer`` is the path of a tokenizer file that drops white space; every
    executor must be able to read it.  ``offset`` counts the ids before a
    document in its file.  NULL and empty texts are an end id alone.  Rows that
    repeat a ``doc_id`` are all written, next to each other, in text order.
    """

    def encode(batches):
        offset = 0
        for batch in batches:
            ids, done = batch.column("doc_id"), 0
            for part in slices(batch.column("text"), SLICE_BYTES):
                tokens = _with_end(_encoder(tokenizer)(part), end_id)
                counts = np.diff(tokens.offsets.to_numpy()).astype(np.int64)
                offsets = offset + np.cumsum(counts) - counts
                offset += int(counts.sum())
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(done, len(part)), pa.array(offsets), pa.array(counts.astype(np.int32)), tokens],
                    ["doc_id", "offset", "n_tokens", "tokens"],
                )
                done += len(part)

    bound_batches(documents.sparkSession)
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    kind = documents.schema["doc_id"].dataType.simpleString()
    encoded = ordered.mapInArrow(encode, f"doc_id {kind}, offset bigint, n_tokens int, tokens array<int>")
    encoded.write.options(**FILE_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``tokens``.

    Filters on ``doc_id`` skip row groups and pages, and unused columns are not read.
    """
    files = spark.read.parquet(path).select("*", F.col("_metadata.file_path").alias("file"))
    totals = files.groupBy("file").agg(F.min("doc_id").alias("least"), F.sum("n_tokens").alias("total"))
    before = Window.orderBy("least", "file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    starts = totals.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    return files.join(F.broadcast(starts), "file").select(
        "doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "tokens"
    )


def _crc32(tokens: pa.Array) -> pa.Array:
    data = memoryview(tokens.flatten().to_numpy().astype("<u4")).cast("B")
    bounds = (tokens.offsets.to_numpy().astype(np.int64) - tokens.offsets[0].as_py()) * 4
    return pa.array([zlib.crc32(data[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())], pa.int64())


def token_digests(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Write ``documents`` as token files in the shared folder and report, from
    the files, where each document starts, its number of ids and their CRC-32
    (as little-endian 32-bit integers)."""
    path = fresh_work_path(documents.sparkSession, "token-files")
    write_token_files(documents, path, tokenizer)
    return read_token_files(documents.sparkSession, path).select(
        "doc_id", "start", F.col("n_tokens").cast("bigint").alias("n_tokens"), F.arrow_udf(_crc32, "bigint")("tokens").alias("ids_crc32")
    )


def tokenized_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token files of all stored documents, with the tokenizer in ``$TOKENIZER_DIR``."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return token_digests(read_table(spark, tables, "documents"), tokenizer)
