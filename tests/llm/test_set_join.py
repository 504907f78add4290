"""The shingle join against comparing all pairs, on rows made up here."""

import random

import numpy as np
import pytest

from quotestream.llm.set_join import linked_documents, links, marks

SCHEMA = "doc_id long, text string, key string, n int"


def plain_shingles(text, k=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i:i + k]) for i in range(max(len(words) - k + 1, 1))} if words else set()


def plain_components(sets, percent):
    component = list(range(len(sets)))
    near = [[j for j, b in enumerate(sets) if a and b and 100 * len(a & b) >= percent * len(a | b)] or [i] for i, a in enumerate(sets)]
    while True:
        new = [min(component[j] for j in n) for n in near]
        if new == component:
            return component
        component = new


def edited(words, changes, choose):
    words = [*words]
    for i in choose.sample(range(len(words)), min(changes, len(words))):
        words[i] = f"e{choose.randrange(10**6)}"
    return words


@pytest.fixture(scope="module")
def texts():
    """Groups of copies with more and more changes, chains of them, short texts."""
    choose, found = random.Random(5), []
    for n in [1, 2, 3, 9, 11, 12, 14, 20, 25, 40, 80, 150, 400, 1500]:
        base = [f"w{choose.randrange(3000)}" for _ in range(n)]
        found += [base, base + ["end"], *[edited(base, c, choose) for c in (1, 1, 2, 3, n // 60, n // 40, n // 30)]]
        for _ in range(6):  # a chain whose ends are far apart
            found.append(edited(found[-1], max(1, n // 100), choose))
    return [" ".join(w) for w in found] + [None, "", " \n", "One  two THREE", "one two\tthree", "é É", "é é"]


@pytest.mark.parametrize("percent, block", [(90, 1 << 22), (90, 700), (80, 1 << 22)])
def test_components_match_all_pairs(spark, texts, percent, block):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    got = sorted(map(tuple, linked_documents(docs, percent=percent, block_shingles=block).collect()))
    sets = [plain_shingles(t) for t in texts]
    assert got == [(i, len(s), c) for i, (s, c) in enumerate(zip(sets, plain_components(sets, percent)))]


@pytest.mark.parametrize("percent", [80, 90, 95])
def test_linked_sets_share_a_mark(percent):
    make = np.random.default_rng(percent)
    for n in [5, 10, 11, 19, 20, 21, 60, 100, 137, 138, 700, 5000]:
        for _ in range(20):
            whole = make.integers(0, 2 ** 64, n, np.uint64)
            cut = int(make.integers(0, n + 1))  # of the n shingles of both, as few as allowed are shared
            differ = n - -(-percent * n // 100)
            a, b = np.delete(whole, np.arange(min(cut, differ))), np.delete(whole, np.arange(n - differ + min(cut, differ), n))
            if differ and len(a) and len(b):
                found, owner = marks(np.concatenate([a, b]), np.array([len(a), len(b)]), percent)
                assert {*found[owner == 0].tolist()} & {*found[owner == 1].tolist()}


def test_search_reaches_all_that_is_linked():
    choose = random.Random(9)
    sets = [{*choose.sample(range(60), 40)} for _ in range(150)]
    component = np.arange(len(sets))
    for a, b in links([np.array(sorted(s), np.uint64) for s in sets], 65):
        component[component == component[b]] = component[a]
        assert 100 * len(sets[a] & sets[b]) >= 65 * len(sets[a] | sets[b])
    plain = np.array(plain_components(sets, 65))
    assert ((component[:, None] == component) == (plain[:, None] == plain)).all()


def test_odd_rows(spark):
    rows = [(1, "a b c d", "x", 1), (1, "a b c d", "x", 1), (1, "other words here", "x", 1), (None, "a b c d", "x", 1), (None, "alone at last", "x", 1), (None, None, "x", 1)]
    got = linked_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [(1, 2, 1), (1, 2, 1), (1, 1, 1), (None, 2, 1), (None, 1, None), (None, 0, None)]))
    assert linked_documents(spark.createDataFrame([], SCHEMA)).count() == 0
