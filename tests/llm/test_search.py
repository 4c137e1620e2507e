"""Ranked search against scores of every document, and the treap against plain sums."""

import re
from collections import Counter
from math import floor, log

import numpy as np

from moundkit.llm import search
from moundkit.llm.search import best_documents
from moundkit.llm.treap import K2Treap


def terms_of(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in found)


def plain_search(rows, items, most):
    docs = [(doc_id, terms_of(text)) for doc_id, text in rows]
    n_docs, n_terms = sum(bool(t) for _, t in docs), sum(t.total() for _, t in docs)
    df = Counter(w for _, t in docs for w in t)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, own in docs:
            m = 100 - 25 + 25 * own.total() * n_docs // n_terms
            score = sum(n * floor(1000 * log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * own[w] // (1000 * own[w] + 12 * m))
                        for w, n in terms_of(text).items() if own[w])
            if score:
                scores.append((-score, doc_id is None, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in
                  enumerate(sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:most], 1)]
    return found


def test_results_equal_scores_of_every_document(spark, docs, rows, monkeypatch):
    items = [(1, "w1 w2 w3 W3, w4 w5"), (2, rows[0][1]), (3, rows[5][1]), (4, None), (5, "unseen"), (6, "one TWO é 漢字"), (None, "w7"), (1, "w8 w8")]
    monkeypatch.setattr(search, "ITEMS_AT_ONCE", 5)
    found = best_documents(docs, spark.createDataFrame(items, "item_id int, text string"), most=7).collect()
    assert Counter(tuple(r) for r in found) == Counter(plain_search([r[:2] for r in rows], items, 7))


def test_best_columns_equal_plain_sums():
    random = np.random.default_rng(3)
    for rows, columns, held in ((1, 1, 1), (5, 300, 400), (200, 3000, 9000), (40, 64, 2000)):
        grid = np.zeros((rows, columns), np.int64)
        grid[random.integers(0, rows, held), random.integers(0, columns, held)] = random.integers(1, 9, held)
        treap = K2Treap(*np.nonzero(grid), grid[grid > 0])
        for most in (1, 20):
            own = random.choice(rows, min(rows, 12), replace=False)
            times = random.integers(1, 4, len(own))
            sums = times @ grid[own]
            order = [c for c in np.lexsort([np.arange(columns), -sums]) if sums[c]][:most]
            found, scores = treap.best_columns(own, times, most)
            assert found.tolist() == order and scores.tolist() == sums[order].tolist()
    small = K2Treap(np.array([1]), np.array([0]), np.array([4]))
    assert [x.tolist() for x in small.best_columns(np.array([1, 5]), np.array([1, 1]), 3)] == [[0], [4]]  # row 5 lies outside
    nothing = np.zeros(0, np.int64)
    assert len(K2Treap(nothing, nothing, nothing).best_columns(np.array([0]), np.array([1]), 3)[0]) == 0


def test_no_documents_or_items(spark, docs, no_docs):
    items = spark.createDataFrame([(1, "w1")], "item_id int, text string")
    assert best_documents(no_docs, items).count() == 0
    assert best_documents(docs, items.limit(0)).count() == 0
