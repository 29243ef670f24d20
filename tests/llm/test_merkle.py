from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from farebox.llm import merkle


def H(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[str]]:
    """Root of a list of nodes and the joined siblings of each of them, level by level."""
    proofs, where = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(where):
            run = i // 16 * 16
            proofs[leaf] += "".join(n for j, n in enumerate(nodes[run:run + 16], run) if j != i)
        nodes, where = [H(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)], [i // 16 for i in where]
    return nodes[0], proofs


def text_digest(*values) -> str:
    return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


@pytest.mark.parametrize("sizes", [{None: 3, "a": 1, "é": 17, "z": 4096 + 16 * 16 + 1}, {"one": 1}, {f"s{i:04}": 1 + i % 3 for i in range(300)}])
def test_manifest_equals_a_tree_built_in_one_piece(spark, sizes):
    rows = [(source, i * 7 % n, f"text {i} é") for source, n in sizes.items() for i in range(n) if n % 7]
    df = spark.createDataFrame(rows, "source string, id long, root string").repartition(5)
    got = {(r.source, r.id): r for r in merkle.manifest(df, "source", "id", merkle.row_digest("source", "id", "root")).select(
        "*", merkle.fold("leaf", "witness").alias("folded"), merkle.witness_digest("witness").alias("proof")).collect()}
    assert len(got) == len(rows)
    trees: dict = {}
    for source, i, text in sorted(rows, key=lambda r: ((r[0] or "").encode(), r[1])):
        trees.setdefault(source, []).append((i, text_digest(source, i, text)))
    tops = {source: climb([leaf for _, leaf in leaves]) for source, leaves in trees.items()}
    root, upper = climb([top for top, _ in tops.values()])
    for (source, leaves), above in zip(trees.items(), upper):
        for (i, leaf), proof in zip(leaves, tops[source][1]):
            r = got[source, i]
            assert (r.leaf, r.subroot, r.root, r.folded) == (leaf, tops[source][0], root, root)
            assert r.proof == H(proof + above)


def test_a_changed_row_does_not_fold_to_the_root(spark):
    rows = spark.createDataFrame([(i, "a") for i in range(40)] + [(None, None), (3, "a")], "id long, source string")
    found = merkle.manifest(rows, "source", "id", merkle.row_digest("id", "source"))
    other = merkle.fold(merkle.row_digest(F.col("id") + 1, "source"), "witness")
    got = found.select("id", (other == F.col("root")).alias("same"), (merkle.fold("leaf", "witness") == F.col("root")).alias("ok")).collect()
    assert len(got) == 42 and all(r.ok for r in got)
    assert [r.same for r in got if r.id is not None] == [False] * 41


def test_empty_table(spark):
    rows = spark.createDataFrame([], "id long, source string, leaf int")
    found = merkle.manifest(rows, "source", "id", merkle.row_digest("id"))
    assert found.columns == ["id", "source", *merkle.ADDED] and found.count() == 0
