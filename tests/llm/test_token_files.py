import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlens.llm import token_files
from tests.llm.samples import corpus

# Made up to be hard to tokenize by parts.
ODD = [
    "Don't we'll I'M it's,ok", "á é,. Å", "x <|endoftext|> y<|endoftext|>z <|ENDOFTEXT|>", "mark  here",
    "a.b. c., d.\ne,\tf", "12,345.67 ...!!! ?!.", " nbsp   wide\x1cfs\x85nel", "日本語 のテキスト。", "İstanbul ΣΑΣ ß", "🙂🙃 ok", "\x00nul", None, "",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)


def expected(rows, path):
    tokenizer, start, out = Tokenizer.from_file(path), 0, []
    for doc, text in sorted(rows, key=lambda r: (r[0], r[1] or "")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        out.append((doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def test_odd_texts_equal_those_encoded_whole(spark, path):
    rows = [*enumerate(ODD, 1000), *corpus(3), (1003, "again"), (1003, "again")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"offset": F.lit("x"), "tokens": F.lit(0)})
    found = [tuple(r) for r in token_files.token_digests(frame.repartition(5), path).orderBy("start").collect()]
    assert found == expected(rows, path)
    assert token_files.token_digests(frame.limit(0), path).collect() == []


def test_stored_documents(spark, small, path):
    found = [tuple(r) for r in token_files.tokenized_documents(spark, small).orderBy("start").collect()]
    rows = [tuple(r) for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()]
    assert found == expected(rows, path)


def test_files_are_ordered_and_skip_by_document(spark, scratch, path):
    import pyarrow.parquet as pq

    rows = spark.range(5000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text number "), "id").alias("text"))
    token_files.write_token_files(rows, f"{scratch}/tokens", path)
    files = sorted(f"{scratch}/tokens/{f}" for f in os.listdir(f"{scratch}/tokens") if f.endswith(".parquet"))
    ids = [i for f in files for i in pq.read_table(f, columns=["doc_id"])["doc_id"].to_pylist()]
    assert ids == list(range(5000))
    group = pq.ParquetFile(files[0]).metadata.row_group(0)
    columns = {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
    assert "RLE_DICTIONARY" in columns["tokens.list.element"].encodings
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
    assert columns["tokens.list.element"].has_offset_index and columns["doc_id"].has_column_index
    plan = token_files.read_token_files(spark, f"{scratch}/tokens").select("doc_id", "start").where("doc_id = 7")
    assert plan.count() == 1 and "tokens:array" not in plan._jdf.queryExecution().executedPlan().toString()
