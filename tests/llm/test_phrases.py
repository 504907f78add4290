"""Phrase mining against counting every phrase in plain Python, on rows made up here."""

import random
import re
from collections import Counter, defaultdict

import pytest

from quotestream.llm.phrases import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n int"


def plain(rows, min_count, max_words, top, percent=100):
    f, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            f[lang or "und"].update(tuple(words[i:i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1))
    out = []
    for lang, counts in f.items():
        found, inner = [], Counter()
        for p, a in counts.items():
            if len(p) > 2 and a >= min_count:
                for n in range(2, len(p)):
                    for i in range(len(p) - n + 1):
                        inner[p[i:i + n]] = max(inner[p[i:i + n]], a)
        for p, a in counts.items():
            if len(p) > 1 and a >= min_count and 100 * inner[p] < percent * a:
                score, _, l, r = min((1000 * a * total[lang] // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]])
                                     for k in range(1, len(p)))
                found.append((" ".join(p), a, l, r, total[lang], score))
        found.sort(key=lambda x: (-x[5], -x[1], x[0].encode()))
        out += [(lang, i, *x) for i, x in enumerate(found[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    choose = random.Random(3)
    names = ["a", "B", "b", "the", "The", "é", "É", "w\x01", "x-y", "😀"]
    texts = ["".join(choose.choice(names) + choose.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ", "]) for _ in range(choose.randrange(40)))
             for _ in range(300)]
    odd = [None, "", " \t ", "...", "new york city hall " * 400, "the the the the the the the", "b", "x" * 5000]
    return [(i, t, [None, "en", "de", "en"][i % 4], "x", 1) for i, t in enumerate([*texts, *odd, odd[4]])]


@pytest.mark.parametrize("min_count, max_words, top, budget, percent", [(5, 5, 2000, 1 << 20, 100), (3, 4, 7, 10, 100), (2, 2, 50, 3, 100), (4, 5, 2000, 25, 60)])
def test_phrases_match_plain_counting(spark, rows, min_count, max_words, top, budget, percent):
    got = collocations(spark.createDataFrame(rows, SCHEMA), min_count, max_words, top, percent, budget)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == plain(rows, min_count, max_words, top, percent)


def test_no_documents_give_no_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
