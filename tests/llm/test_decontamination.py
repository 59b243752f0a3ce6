import hashlib
import re

import pytest
from pyspark.sql import functions as F

from fleetlens.llm import decontamination
from tests.llm.samples import corpus


def words_of(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def brute_force(documents, benchmark, window=10):
    out = []
    for doc, text in documents:
        own, hit, items = words_of(text), set(), set()
        places = {}
        for item, item_text in benchmark:
            test = words_of(item_text)
            size = min(window, len(test))
            if size not in places:
                places[size] = {}
                for i in range(len(own) - size + 1):
                    places[size].setdefault(tuple(own[i : i + size]), []).append(i)
            for i in range(len(test) - size + 1) if size else ():
                for at in places[size].get(tuple(test[i : i + size]), ()):
                    hit.update(range(at, at + size))
                    items.add(str(item))
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        out.append((doc, len(own), len(hit), len(items), digest, bool(hit)))
    return sorted(out)


def test_stored_documents(spark, small):
    found = decontamination.contaminated_documents(spark, small)
    documents = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()
    benchmark = spark.read.parquet(f"{small}/benchmark.parquet").select("item_id", "text").collect()
    rows = sorted(tuple(r) for r in found.collect())
    assert rows == brute_force(documents, benchmark)
    assert any(r[-1] for r in rows)


@pytest.mark.parametrize("max_words", [10**6, 12])
def test_short_odd_and_repeated_items_in_one_or_more_parts(spark, max_words):
    documents = corpus(7)
    long = next(text for _, text in documents if text and len(text.split()) > 100)
    benchmark = [(1, " ".join(long.split()[20:45])), (1, "forest, tree"), (2, "Word"), (3, None), (4, ""), (5, "?!"), (2, "Word")]
    frame = spark.createDataFrame(documents, "doc_id long, text string").withColumns({"hits": F.lit(1), "n_words": F.lit("x")})
    items = spark.createDataFrame(benchmark, "item_id long, text string").withColumn("hits", F.lit(2))
    found = decontamination.benchmark_hits(frame, items, max_broadcast_words=max_words)
    rows = found.select("document.doc_id", "n_words", decontamination.covered_words(), "items").collect()
    expected = brute_force(documents, benchmark)
    assert sorted((r[0], r[1], r[2], len(r[3])) for r in rows) == [e[:4] for e in expected]


def test_spans_are_cut_out_and_mostly_copied_documents_dropped(spark):
    item = "what is the capital of the old kingdom by the sea"  # made up for the test
    rows = [(1, f"Befôre, {item.upper()}? after that many more words of prose follow here and there.", 9), (2, item, 9), (3, None, 9), (4, "clean  text", 9)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    left = decontamination.remove_benchmark_text(documents, benchmark)
    assert left.columns == documents.columns
    assert {r.doc_id: (r.text, r.n_chars) for r in left.collect()} == {
        1: ("Befôre, ? after that many more words of prose follow here and there.", 68), 3: (None, 9), 4: ("clean  text", 9),
    }
    assert decontamination.remove_benchmark_text(documents.limit(0), benchmark).collect() == []
    assert decontamination.remove_benchmark_text(documents, benchmark.limit(0)).count() == 4


def test_passage_of_many_items_is_one_hit_for_each_place(spark):
    template = "choose the best answer to the question that follows below here"  # made up for the test
    benchmark = spark.createDataFrame([(i, f"{template} {i}") for i in range(2_000)], "item_id long, text string")
    documents = spark.createDataFrame([(1, f"{template} or not. " * 300)], "doc_id long, text string")
    row = decontamination.benchmark_hits(documents, benchmark).first()
    assert len(row.hits) == 2 * 300 and len(row["items"]) == 2_000
