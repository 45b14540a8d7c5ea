"""The Merkle manifest against a plain recursive tree."""

from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from frameweave.llm import manifest

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def H(text):
    return sha256(text.encode()).hexdigest()


def leaf_of(row):
    return H("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def proofs_of(nodes):
    """The root over some nodes, and for each the (before, after) pairs up to it."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, grouped = [], []
        for k in range(0, len(nodes), 2):
            run = nodes[k : k + 2]
            for j in range(len(run)):
                for i in owners[k + j]:
                    paths[i].append(("".join(run[:j]), "".join(run[j + 1 :])))
            parents.append(H("".join(run)))
            grouped.append(sum(owners[k : k + 2], []))
        nodes, owners = parents, grouped
    return nodes[0], paths


def expected(rows, claim):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    langs = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    for lang in langs:
        groups[lang].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
    trees = [proofs_of([leaf_of(r) for r in groups[lang]]) for lang in langs]
    root, upper = proofs_of([subroot for subroot, _ in trees])
    found = []
    for lang, (subroot, paths), above in zip(langs, trees, upper):
        for row, path in zip(groups[lang], paths):
            node = leaf_of(claim(row))
            for before, after in path + above:
                node = H(before + node + after)
            proof = H("".join(b + a for b, a in path + above))
            found.append((row[0], leaf_of(row), subroot, root, proof, node, node == root))
    return found


@pytest.mark.parametrize("levels", [1, 2, 10])
def test_proofs_equal_a_plain_tree(spark, levels):
    rows = [(i, None if i % 5 else "web", ["en", "de", None, ""][min(i % 9, 3)], None if i % 8 == 3 else i, f"té {i}" * (i % 3)) for i in range(45)]
    rows += [(100, "x", "fr", 3, None), (7, "again", "en", 1, "other text"), rows[4], rows[4], (None, None, "en", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    claimed = F.when(F.col("doc_id") % 4 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    claim = lambda r: (*r[:3], r[3] + 1 if r[3] is not None and r[0] is not None and r[0] % 4 == 0 else r[3], r[4])
    # Extra columns with the names used inside change nothing.
    docs = docs.withColumns({"tree": F.lit("x"), "at": F.lit(1), "digest": F.lit("y")})
    got = [tuple(r) for r in manifest.prove_rows(docs, {"n_chars": claimed}, segment_levels=levels).collect()]
    key = lambda r: (r[0] is None, r[0] or 0, r[1], r[4])
    assert sorted(got, key=key) == sorted(expected(rows, claim), key=key)


def test_one_row_and_no_rows(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    row = (3, "web", "en", 2, "hi")
    (got,) = manifest.prove_rows(spark.createDataFrame([row], schema)).collect()
    assert (got.leaf, got.subroot, got.root, got.verified) == (leaf_of(row),) * 3 + (True,)
    assert got.proof_sha256 == H("")
    assert manifest.prove_rows(spark.createDataFrame([], schema)).count() == 0


def test_documents_table(spark, data_root):
    result = manifest.manifest_of_documents(spark, f"{data_root}/sf0.001")
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select(COLUMNS).collect()
    changed = lambda r: (*r[:3], r[3] + 1 if r[3] is not None and crc32(str(r[0]).encode()) % 7 == 0 else r[3], r[4])
    got = {tuple(r) for r in result.collect()}
    assert len(got) == len(docs) and got == set(expected([tuple(r) for r in docs], changed))
