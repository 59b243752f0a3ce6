from collections import Counter

import corpus_pipeline


def test_run_equals_the_stages_applied_by_hand(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    columns, kept = docs.columns, [docs.collect()]
    for _, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, tiny)
        kept.append(result.collect())
        docs = spark.createDataFrame(kept[-1], result.schema)
        assert docs.columns == columns or stage is corpus_pipeline.write_tokens
    assert Counter(corpus_pipeline.run(spark, tiny).collect()) == Counter(kept[-1])

    given, clean, single, cut, mixed, _ = kept
    ids = [{r.doc_id for r in rows} for rows in (given, clean, single, cut, mixed)]
    assert all(later <= earlier for earlier, later in zip(ids, ids[1:]))
    assert len({r.text for r in single}) == len(single) < len(clean)
    texts = {r.doc_id: r.text or "" for r in single}
    assert all(len(r.text or "") <= len(texts[r.doc_id]) for r in cut)


def test_toxic_documents_go_and_others_stay(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{small}/labels.parquet").collect()}
    kept = Counter(labels.get(r.doc_id) for r in corpus_pipeline.drop_toxic(spark, docs, small).select("doc_id").collect())
    given = Counter(labels.get(r.doc_id) for r in docs.select("doc_id").collect())
    assert given[1] > 2 * kept[1] and kept[0] > 0.95 * given[0]
