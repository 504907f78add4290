"""The Merkle manifest against a tree built row by row, on rows made up here."""

from functools import reduce
from hashlib import sha256

import pytest

from quotestream.llm.merkle import audit, build_manifest, missing_nodes

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, place int"


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row) -> str:
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def plain_root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [h(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


@pytest.fixture(scope="module")
def rows():
    """A large source, small ones, a null one, odd texts, a repeated row and a
    null id; two columns are named like the operator's own."""
    texts = [None, "", "é\n😀", "a\nb", "x" * 5000]
    made = [(i, None if i % 50 == 0 else "big" if i % 3 else f"s{i % 7}", None if i % 5 else "en", i, texts[i % 5], "x", 1) for i in range(200)]
    return [*made, made[7], (None, "big", "en", 1, "no id", "x", 1)]


@pytest.mark.parametrize("subtree_levels, block", [(1, 7), (2, 50), (9, 8192)])
def test_every_document_proves_itself(spark, rows, subtree_levels, block):
    docs = spark.createDataFrame(rows, SCHEMA)
    manifest = build_manifest(docs, subtree_levels)
    sources = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        sources.setdefault(row[1], []).append(plain_leaf(row))
    subroots = {s: plain_root(leaves) for s, leaves in sources.items()}
    assert manifest.root == plain_root([subroots[s] for s in sorted(subroots, key=lambda s: (s is not None, s or ""))])
    found = audit(docs, manifest, block).collect()
    assert len(found) == len(rows) and all(r.verified for r in found)
    expected = {r[0]: (plain_leaf(r), subroots[r[1]]) for r in rows}
    for r in found:
        assert (r.leaf, r.subroot) == expected[r.doc_id]
        assert reduce(lambda d, step: h(step.before, d, step.after), r.proof, r.leaf) == manifest.root


def test_changed_moved_and_unknown_documents_fail(spark, rows):
    manifest = build_manifest(spark.createDataFrame(rows, SCHEMA))
    now = [(*rows[3][:4], "changed", "x", 1), (rows[4][0], "other source", *rows[4][2:]), (999, *rows[5][1:]), rows[6]]
    found = {r.doc_id: r for r in audit(spark.createDataFrame(now, SCHEMA), manifest, 20).collect()}
    assert {i: r.verified for i, r in found.items()} == {3: False, 4: False, 999: False, 6: True}
    assert found[999].proof is None and found[3].leaf == plain_leaf(rows[3])


def test_an_empty_table_has_no_root(spark):
    docs = spark.createDataFrame([], SCHEMA)
    manifest = build_manifest(docs)
    assert manifest.root is None and audit(docs, manifest).count() == 0


def test_documents_side_by_side_need_few_nodes():
    import numpy as np

    assert list(missing_nodes(81, np.arange(27, 54))) == [(3, 0), (3, 2)]
    assert list(missing_nodes(81, np.arange(81))) == []
    assert len(list(missing_nodes(81, np.array([40])))) == 8
