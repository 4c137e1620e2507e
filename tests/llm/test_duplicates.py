"""Exact and near duplicates and vector links against brute force."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from moundkit.llm.components import component_roots
from moundkit.llm.cover_tree import similar_vectors
from moundkit.llm.cuckoo import CuckooIndex
from moundkit.llm.exact_dedup import drop_exact_duplicates, exact_duplicates, update_live_digests
from moundkit.llm.minhash_dedup import drop_near_duplicates, near_duplicates


def groups(n, linked):
    """Component number of each of n things."""
    part = list(range(n))
    for a, b in linked:
        old, new = part[a], part[b]
        part = [new if p == old else p for p in part]
    return part


def test_exact_duplicates_match_brute_force(docs, rows):
    found = exact_duplicates(docs).collect()
    assert len(found) == len(rows)
    plain = [(r[1] or "").translate({ord(c): None for c in " \t\n\x0b\x0c\r"}) for r in rows]
    copies = Counter(plain)
    expected = []
    for r, text in zip(rows, plain):
        best = min((-len(x[1] or ""), x[0] is None, x[0] or 0) for x, t in zip(rows, plain) if t == text)
        expected.append((r[0], None if best[1] else best[2], copies[text], hashlib.sha256(text.encode()).hexdigest()))
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == Counter(expected)
    kept = [r for r in found if r.kept]
    assert Counter(r.text_sha256 for r in kept) == {h: 1 for h in {r.text_sha256 for r in found}}
    assert all(r.doc_id == r.keep_id for r in kept)


def test_near_duplicates_match_brute_force(docs, rows):
    found = near_duplicates(docs).collect()
    sets = []
    for r in rows:
        words = (r[1] or "").encode().lower().split()
        width = min(5, len(words))
        sets.append({tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if width else set())
    part = groups(len(rows), [(a, b) for a in range(len(rows)) for b in range(a)
                              if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])])
    smallest = {p: min((r[0] for r, q in zip(rows, part) if q == p and r[0] is not None), default=None) for p in part}
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == \
        Counter((r[0], len(s), smallest[p]) for r, s, p in zip(rows, sets, part))
    assert sum(r.kept for r in found) == len(set(part))
    assert len({r.component_id for r in found if r.n_shingles}) < len({r[0] for r in rows})


def test_pairs_at_the_threshold_are_linked(spark):
    # Made-up words: of each pair's 160 shingles, 120 are in both texts.
    pairs = [[" ".join(f"{end if at >= 124 else 'w'}{pair}.{at}" for at in range(144)) for end in "xy"] for pair in range(1000)]
    docs = spark.createDataFrame([(2 * i + j, text) for i, pair in enumerate(pairs) for j, text in enumerate(pair)], "doc_id long, text string")
    assert [r.doc_id for r in near_duplicates(docs).collect() if r.component_id != r.doc_id // 2 * 2] == []


def test_dropping_keeps_columns_and_one_row_of_each_group(docs, no_docs):
    for drop, describe in ((drop_exact_duplicates, exact_duplicates), (drop_near_duplicates, near_duplicates)):
        left = drop(docs)
        assert left.schema == docs.schema
        assert left.count() == describe(docs).where("kept").count()
        assert drop(no_docs).count() == 0


def test_rows_repeated_by_a_plan_are_told_apart(spark, tmp_path):
    long_text = " ".join(f"w{i}" for i in range(50))
    spark.createDataFrame([(1, long_text), (2, long_text + " x"), (3, "other words")], "doc_id long, text string").write.parquet(str(tmp_path / "t"))
    docs = spark.read.parquet(str(tmp_path / "t")).withColumn("_row_at", F.lit("mine"))
    twice = spark.createDataFrame([(1,), (1,), (2,), (3,), (3,)], "doc_id long")
    repeated = [docs.withColumn("n", F.explode(F.array(F.lit(1), F.lit(2)))), docs.join(twice, "doc_id"), docs.union(docs)]
    for table in repeated:
        assert sorted(r.doc_id for r in drop_exact_duplicates(table).collect()) == [1, 2, 3]
        left = drop_near_duplicates(table).collect()
        assert sorted(r.doc_id for r in left) == [1, 3] and {r["_row_at"] for r in left} == {"mine"}


def test_cuckoo_index_inserts_finds_deletes_and_grows():
    digests = np.random.default_rng(1).integers(0, 2**63, (20_000, 4)).astype(np.uint64)
    index = CuckooIndex(buckets=16)
    for part in np.array_split(digests[:15_000], 7):
        index.insert(part)
    found = index.find(digests)
    assert (found[:15_000] == np.arange(15_000)).all() and (found[15_000:] == -1).all()
    same_tag = digests[:100].copy()
    same_tag[:, 3] ^= np.uint64(1)  # same tag and bucket, another digest
    assert (index.find(same_tag) == -1).all()
    index.delete(digests[:5_000])
    assert (index.find(digests[:5_000]) == -1).all() and (index.find(digests[5_000:15_000]) >= 0).all()
    index.insert(digests[:5_000])
    assert (index.find(digests[:15_000]) >= 0).all()


def test_live_digests_follow_documents(spark):
    def table(**copies):
        return spark.createDataFrame([(hashlib.sha256(k.encode()).digest(), n) for k, n in copies.items()], "digest binary, copies long")
    live = update_live_digests(table(a=2, b=1), table(b=1, c=3), table(a=2, b=1, d=4))
    assert {bytes(r.digest): r.copies for r in live.collect()} == {hashlib.sha256(b"b").digest(): 1, hashlib.sha256(b"c").digest(): 3}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(0, 300)] + [(1000, i) for i in range(1001, 1200)] + [(5, 5), (2, 1)]
    roots = {r.node: r.root for r in component_roots(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {i: 0 for i in range(1, 301)} | {i: 1000 for i in range(1001, 1200)}


@pytest.mark.parametrize("size", [0, 1, 700])
def test_vector_links_match_brute_force(spark, size):
    random = np.random.default_rng(3)
    centers = random.normal(size=(40, 16))
    made = [(centers[i % 40] + random.normal(scale=0.12 + 0.1 * (i % 3), size=16)).tolist() for i in range(size)]
    # made-up odd vectors
    odd = [None, [], [0.0] * 16, [math.nan] * 16, [math.inf] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0]] if size else []
    vectors = [*enumerate(made), *((1000 + i, v) for i, v in enumerate(odd))]
    found = {r.vec_id: r for r in similar_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<double>")).collect()}
    unit = np.array(made).reshape(-1, 16) / (np.linalg.norm(np.array(made).reshape(-1, 16), axis=1, keepdims=True) + 1e-300)
    linked = unit @ unit.T >= 0.95
    part = groups(size, [(int(a), int(b)) for a, b in zip(*np.nonzero(np.tril(linked, -1)))])
    assert len(found) == len(vectors)
    for i in range(size):
        assert (found[i].n_links, found[i].component_id) == (linked[i].sum() - 1, part.index(part[i]))
    if size:
        assert [found[1000 + i].n_links for i in range(8)] == [0, 0, 0, 0, 0, 0, 1, 1] and found[1007].component_id == 1006
