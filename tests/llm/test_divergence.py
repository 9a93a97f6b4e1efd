"""Divergence of sources against plain sums over all terms; all texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from intakeflow.llm import divergence as D

SCHEMA = "doc_id long, text string, lang string, source string, n long"


def brute(rows: list[tuple]) -> set[tuple]:
    counts, documents, found = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, _ in rows:
        terms = re.findall("[^\\x00-\\x40\\x5B-\\x60\\x7B-\\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    for lang, seen in documents.items():
        terms = [t for t, n in seen.items() if n >= 3]
        groups = {s: c for (at, s), c in counts.items() if at == lang}

        def shares(count, terms=terms):
            total = sum(count[t] for t in terms)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(terms)) for t in terms}

        usual = shares(sum(groups.values(), Counter()))
        for source, count in groups.items():
            p = shares(count)
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in terms), other) for other, q in ((o, shares(c)) for o, c in groups.items()) if other != source]
            over = [(-((p[t] - usual[t]) ** 2 // usual[t]), t.encode()) for t in terms if count[t] and p[t] > usual[t]]
            found |= {(lang, source, "pair", item, -value, k + 1) for k, (value, item) in enumerate(sorted(pairs))}
            found |= {(lang, source, "term", item.decode(), -value, k + 1) for k, (value, item) in enumerate(sorted(over)[:200])}
    return found


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    words = [f"{a}{b}" for a in ("Ab", "ça", "été", "x", "ÜB", "zu") for b in "abcdefghijklmnopqrstuvwxyzäé"]
    found = [(k, " ".join(rng.choices(words, k=40)) + ", 12_" + "rare" * (k % 7), ["en", "fr", None][k % 3], f"s{rng.randrange(4) ** 2}", 1) for k in range(90)]
    return [*found, found[0], (90, None, "en", None, None), (91, "", None, "s0", 1), (92, "only one", "lone", "a", 1), (93, "nothing shared", "lone", "b", 1), (None, "ab " * 100_000, "en", "s1", 1)]


@pytest.mark.parametrize("cells", [1 << 18, 100])
def test_divergence_equals_plain_sums(spark, rows, monkeypatch, cells):
    monkeypatch.setattr(D, "CELLS", cells)
    assert set(map(tuple, D.source_divergence(spark.createDataFrame(rows, SCHEMA)).collect())) == brute(rows)


def test_no_documents(spark):
    assert D.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_equal_subtrees_are_one_node():
    trees = D.hash_cons(np.array([[1, 2, 1, 2], [0, 0, 1, 2], [1, 2, 1, 2]]))
    assert [len(level) for level in trees[:-1]] == [3, 2, 2] and trees[-1][0] == trees[-1][2] != trees[-1][1]
    assert D.share(10**12, 10**13, 5) == 1 + 10**9 * (10**12 + 1) // (10**13 + 5)
