"""Shards of a weighted hash tree against a plain descent, and what moves when the tree changes."""

import struct
import zlib
from collections import Counter
from math import log

import xxhash
from pyspark.sql import functions as F

from moundkit.llm.sharding import Shard, even_layout, row_key, shard_documents, shard_of, write_shards


def spark_hash(*values):
    seed = 42
    for value in values:
        if value is not None:
            data = value.encode() if isinstance(value, str) else struct.pack("<q", value)
            seed = xxhash.xxh64_intdigest(data, seed)
    return seed - 2**64 if seed >= 2**63 else seed


def descend(key, layout):
    """Shard of a key: region, rack and shard with the shortest draws."""
    left, names = layout, []
    for level in ("region", "rack", "number"):
        weights = Counter()
        for s in left:
            weights[getattr(s, level)] += s.weight
        def wait(name):
            return -log(((spark_hash(key, "/".join([*names, str(name)])) % 2**64 >> 11) + 0.5) / 2**53) / weights[name]
        best = min(weights, key=wait)
        names.append(str(best))
        left = [s for s in left if getattr(s, level) == best]
    return left[0].number


def test_documents_lie_where_a_plain_descent_ends(docs, rows):
    layout, grown = even_layout(16), even_layout(17)
    found = shard_documents(docs, layout, grown).collect()
    assert len(found) == len(rows)
    expected = Counter()
    for doc_id, text, *_ in rows:
        key, data = spark_hash(doc_id if doc_id is not None else text), (text or "").encode()
        expected[(doc_id, len(data) + 1, zlib.crc32(data), descend(key, layout), descend(key, grown))] += 1
    assert Counter((r["doc_id"], r["size"], r["text_crc32"], r["shard"], r["grown_shard"]) for r in found) == expected
    for shard in {r["shard"] for r in found}:
        slots = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert all(r["grown_shard"] in (r["shard"], 16) for r in found)


def test_rows_move_only_where_weights_change(spark):
    before = [Shard(f"r{n // 6}", f"k{n // 3}", n) for n in range(18)]
    after = [s._replace(weight=4.0) if s.number == 0 else s for s in before]
    ids = spark.range(20_000).select("id", shard_of(F.xxhash64("id"), before).alias("a"), shard_of(F.xxhash64("id"), after).alias("b"))
    moved = ids.where("a != b").collect()
    assert moved and all(r["b"] < 6 for r in moved)  # into or within the first region; the others exchange nothing
    counts = Counter(r["b"] for r in ids.collect())
    assert abs(counts[0] - 4 * 20_000 / 21) < 300 and all(abs(counts[n] - 20_000 / 21) < 150 for n in range(1, 18))
    emptied = [s._replace(weight=0.0) if s.number < 6 else s for s in before]
    assert ids.select(shard_of(F.xxhash64("id"), emptied).alias("c")).agg(F.min("c")).first()[0] == 6


def test_files_hold_every_row_under_its_shard(spark, docs, tmp_path):
    clash = docs.withColumn("shard", F.lit("mine"))
    name = write_shards(clash, str(tmp_path / "out"), even_layout(4))
    back = spark.read.parquet(str(tmp_path / "out"))
    assert name == "_shard" and set(back.columns) == {*clash.columns, name}
    assert back.count() == docs.count()
    assert back.where(F.col(name) != shard_of(row_key("doc_id", "text"), even_layout(4))).count() == 0


def test_no_documents(no_docs):
    assert shard_documents(no_docs, even_layout(2), even_layout(3)).count() == 0
