import hashlib
import zlib
from itertools import groupby

from pyspark.sql import functions as F

from fleetlens.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def grow(nodes, fanout=8):
    """The top of the tree over ``nodes``, and for each node its runs as (before, after)."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + fanout, len(nodes))) for i in range(0, len(nodes), fanout)]
        for run in runs:
            for i in run:
                for m in members[i]:
                    paths[m].append(("".join(nodes[run.start : i]), "".join(nodes[i + 1 : run.stop])))
        members = [[m for i in run for m in members[i]] for run in runs]
        nodes = [digest(*nodes[run.start : run.stop]) for run in runs]
    return nodes[0], paths


def expected(rows, fanout=8):
    """(key, leaf) -> (subroot, root, path) for rows of (group, key, leaf)."""
    ordered = sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2]))
    trees = [list(g) for _, g in groupby(ordered, key=lambda r: r[0])]
    tops = [grow([r[2] for r in tree], fanout) for tree in trees]
    root, upper = grow([t for t, _ in tops], fanout)
    return sorted(
        (r[1] is not None, r[1] or 0, r[2], top, root, path + above)
        for tree, (top, paths), above in zip(trees, tops, upper)
        for r, path in zip(tree, paths)
    )


def test_proofs_equal_those_of_a_tree_built_in_memory(spark):
    rows = [("en", i * 7 % 1000, leaf(i)) for i in range(700)] + [(None, i, leaf(i, "x")) for i in range(8)]
    rows += [("de", 5, leaf("alone")), ("de", None, leaf(None)), ("", 1, leaf("")), ("é", 3, leaf(3)), ("é", 3, leaf(3)), ("é", 3, leaf(4))]
    rows += [(f"lang{i}", i, leaf(i)) for i in range(9)]
    frame = spark.createDataFrame(rows, "tree string, place long, digest string").withColumns({"node": F.lit(1), "row": F.lit("x")})
    for fanout in (8, 3):
        found = manifest.merkle_manifest(frame.repartition(5), "place", "tree", "digest", fanout).collect()
        assert sorted(
            (r["row"]["place"] is not None, r["row"]["place"] or 0, r["row"]["digest"], r.subroot, r.root, [tuple(p) for p in r.path])
            for r in found
        ) == expected(rows, fanout)


def test_small_tables(spark):
    frame = spark.createDataFrame([(None, None, leaf(1))], "tree string, place long, digest string")
    row = manifest.merkle_manifest(frame, "place", "tree", "digest").first()
    assert row.subroot == row.root == leaf(1) and row.path == []
    assert manifest.merkle_manifest(frame.limit(0), "place", "tree", "digest").collect() == []


def test_stored_documents_prove_themselves_and_changed_ones_do_not(spark, tiny):
    documents = {r.doc_id: r for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()}
    leaves = {i: leaf(r.doc_id, r.source, r.lang, r.n_chars, r.text) for i, r in documents.items()}
    rows = {(r[1], r[2]): r[3:] for r in expected([(r.lang, i, leaves[i]) for i, r in documents.items()])}
    found = manifest.proven_documents(spark, tiny).collect()
    assert len(found) == len(documents)
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for r in found:
        subroot, root, path = rows[r.doc_id, leaves[r.doc_id]]
        assert (r.leaf, r.subroot, r.root) == (leaves[r.doc_id], subroot, root)
        assert r.proof_sha256 == digest(*(a + b for a, b in path))
        text = documents[r.doc_id].text
        changed = text is not None and text.translate(lower) != text and zlib.crc32(str(r.doc_id).encode()) % 3 == 0
        assert r.verified == (r.folded_root == root) == (not changed)
