"""Importance resampling against a plain count over all texts."""

import re
from collections import Counter
from hashlib import sha256
from math import floor, log
from zlib import crc32

import pytest

from moundkit.llm.resampling import draw_documents, importance_ranks, run_scans

TARGETS = ["w1 w2, W3 w4!", None, "w1 w1 w1", ""]


def runs_of(text, most):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i:i + n]) for n in range(1, most + 1) for i in range(len(words) - n + 1)]


def plain_ranks(rows, most, buckets, least, percent):
    def bucket(run):
        return crc32(run.encode()) % buckets
    source = Counter(bucket(r) for _, text in rows for r in runs_of(text, most)[1])
    target = Counter(bucket(r) for text in TARGETS for r in runs_of(text, most)[1])
    s_all, t_all = sum(source.values()), sum(target.values())
    found = []
    for doc_id, text in rows:
        words, runs = runs_of(text, most)
        weight = sum(floor(1000 * log((target[b] + 1) * (s_all + buckets) / ((source[b] + 1) * (t_all + buckets)))) for b in map(bucket, runs))
        h = int(sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        found.append((words >= least, weight + floor(-1000 * log(-log((h + 0.5) / 2**32))), doc_id, len(runs), weight))
    found.sort(key=lambda x: (not x[0], -x[1], x[2] is None, x[2] or 0))
    drawn = sum(x[0] for x in found) * percent // 100
    return [(doc_id, n, weight, score, place if place <= drawn else None)
            for place, (_, score, doc_id, n, weight) in enumerate(found, 1)]


@pytest.mark.parametrize("most, buckets, percent", [(1, 10_000, 10), (3, 97, 60)])
def test_ranks_equal_a_plain_count(spark, docs, rows, most, buckets, percent):
    targets = spark.createDataFrame([(t,) for t in TARGETS], "text string")
    found = importance_ranks(docs, targets, most_words=most, buckets=buckets, drawn_percent=percent)
    expected = plain_ranks([r[:2] for r in rows], most, buckets, 20, percent)
    assert Counter(tuple(r) for r in found.select("doc_id", "n_features", "weight", "score", "rank").collect()) == Counter(expected)
    taken = draw_documents(docs, targets, most_words=most, buckets=buckets, drawn_percent=percent)
    assert taken.columns == docs.columns
    assert Counter(r["doc_id"] for r in taken.collect()) == Counter(x[0] for x in expected if x[4])


def test_scans_find_overlapping_runs_of_whole_words():
    assert [m[0] for m in run_scans(2)[1].finditer(b"ab c ab c", overlapped=True)] == [b"ab c", b"c ab", b"ab c"]


def test_no_documents(spark, no_docs):
    assert importance_ranks(no_docs, spark.createDataFrame([("a",)], "text string")).count() == 0
