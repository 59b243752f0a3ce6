import hashlib
import json
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlens.llm import byte_bpe
from tests.llm.samples import corpus

PATH = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.TOKENIZER)
PARTS = ["a", "aa", "'s", "'re", "'", " ", "  ", "\n", "\t", "é", "1", "<|endoftext|>", "<|endo", "!", "?!", "\x1c", "\x85", "　", "Ⅷ", "the", "ing", "語"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


def test_ids_equal_those_of_the_tokenizers_library(tokenizer):
    rng = random.Random(5)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(30))) for _ in range(5000)]
    texts += [f"a{chr(c)}b {chr(c)} 1{chr(c)}{chr(c)}" for c in range(1, 0x3400)]
    texts += ["", "a" * 10_001, "ab" * 5000, "word " * 300_000, "".join(rng.choice("abcdefgh") for _ in range(200_000))]
    own = byte_bpe.ByteBpe(PATH)
    found = own.encode(pa.array(texts))
    assert found.to_pylist() == [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert own.decode(found).to_pylist() == texts
    assert own.decode(found.slice(7, 90)).to_pylist() == texts[7:97]


def test_memory_of_encoded_words_starts_anew_when_full(tokenizer, monkeypatch):
    monkeypatch.setattr(byte_bpe, "KNOWN_BYTES", 1000)
    own = byte_bpe.ByteBpe(PATH)
    for n in range(6):
        text = f"some words {n} and others that come again"
        assert own.encode(pa.array([text])).to_pylist() == [tokenizer.encode(text, add_special_tokens=False).ids]
        assert len(own.known) < 12


def test_incomplete_characters_decode_as_in_the_library(tokenizer):
    ids = [tokenizer.encode("語é🙂", add_special_tokens=False).ids[:n] for n in range(8)]
    assert byte_bpe.ByteBpe(PATH).decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist() == tokenizer.decode_batch(ids, skip_special_tokens=False)


def test_vocabularies_of_another_kind_are_refused(tmp_path):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        byte_bpe.ByteBpe(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    with open(PATH, encoding="utf-8") as file:
        settings = json.load(file)
    settings["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(settings))
    with pytest.raises(ValueError, match="before making them"):
        byte_bpe.ByteBpe(str(tmp_path / "reversed.json"))


def test_columns_come_back_from_their_tokens(spark, tokenizer):
    rows = corpus(9, 80)
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("tokens", F.lit("x"))
    ids = byte_bpe.encoded("text", PATH)
    found = {r.doc_id: r for r in frame.select("doc_id", ids.alias("ids"), byte_bpe.decoded(ids, PATH).alias("back")).collect()}
    assert {i: (r.ids, r.back) for i, r in found.items()} == {i: (tokenizer.encode(t or "", add_special_tokens=False).ids, t or "") for i, t in rows}
    assert frame.limit(0).select(byte_bpe.decoded(ids, PATH)).collect() == []


def test_stored_documents(spark, small, tokenizer):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    found = byte_bpe.encoded_documents(spark, small)
    for r in found.collect():
        ids = tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.n_tokens == len(ids) and r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("<lambda>(text") == 1  # each text is encoded once
