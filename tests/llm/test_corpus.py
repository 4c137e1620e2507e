"""Mixing, packing, token files, secrets, licenses, classifiers and the pipeline."""

import os
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from moundkit.llm import language, licenses, mixing, packing, quality, secrets, token_scan
from moundkit.session import work_root


def test_targets_are_capped_and_shared_again():
    assert mixing.mix_targets(np.array([10, 100, 0]), np.array([3.0, 1.0, 2.0])).tolist() == [30, 80, 0]
    assert mixing.rotating_weights(["b", None, "a", "B"]) == [3, 1, 2, 1]


def test_splitting_tree_spends_exact_quotas():
    quotas = np.array([100, 7, 0, 41])
    source = np.repeat(np.arange(4), quotas)
    place = np.concatenate([np.arange(quota) for quota in quotas])
    shard = mixing.shards_of_places(quotas, 5, source, place, 1)
    assert set(shard) == set(range(5)) and np.ptp(np.bincount(shard)) <= 3
    assert all((np.diff(shard[source == k]) >= 0).all() for k in range(4))  # a shard's places of a source are next to each other
    some = np.arange(0, len(place), 7)  # tasks that see other places agree
    assert (mixing.shards_of_places(quotas, 5, source[some], place[some], 1) == shard[some]).all()


def test_mix_meets_targets_and_repeats_documents(docs, no_docs):
    settings = {"block_words": 500, "shard_words": 4000}
    plan = mixing.mix_plan(docs, **settings).toPandas()
    by_target = plan.groupby("target").agg(size=("size", "sum"), taken=("taken", "sum"), source=("source_size", "first"))
    assert (by_target["size"] == by_target["source"]).all() and (plan["taken"] <= 3 * plan["size"]).all()
    small = by_target[by_target["source"] < 20_000]  # one source is mostly a single very long text
    assert (abs(small["taken"] - small.index) <= 120).all()
    again = mixing.mix_plan(docs, **settings).toPandas()
    key = ["doc_id", "size", "taken"]
    assert plan[key].sort_values(key).values.tolist().__repr__() == again[key].sort_values(key).values.tolist().__repr__()
    clash = docs.withColumns({name: F.lit(name) for name in ("_draw", "_shard", "_row_file", "row")})
    assert mixing.mix_documents(clash, **settings).where("_draw = '_draw' AND _shard = '_shard' AND _row_file = '_row_file'").count() == plan["repeats"].sum()
    mixed = mixing.mix_documents(docs, **settings)
    assert mixed.schema == docs.schema and mixed.count() == plan["repeats"].sum()
    assert mixing.mix_documents(no_docs).count() == 0


def test_mix_does_not_depend_on_the_files(spark):
    rows = [(i, "word " * (1 + i % 37), f"s{i % 3}") for i in range(300)]
    mixes = []
    for some, files in ((rows, 1), (rows[::-1], 4)):
        docs = spark.createDataFrame(some, "doc_id long, text string, source string").repartition(files)
        mixes.append({r.doc_id: (r.taken, r.shards) for r in mixing.mix_plan(docs, block_words=300, shard_words=2000).collect()})
    assert mixes[0] == mixes[1] and len(mixes[0]) == 300


def test_repeated_rows_are_spread_over_blocks(spark):
    docs = spark.createDataFrame([(None, "a b c", "s")] * 400, "doc_id long, text string, source string").coalesce(1)
    plan = mixing.mix_plan(docs, block_words=100, shard_words=200).collect()
    assert len(plan) == 400 and len({r.draw for r in plan}) == 400 and sum(r.taken for r in plan) == 1200


def test_documents_without_words_stay_out_of_the_fill(spark, monkeypatch):
    fill = mixing._fill_cut_block

    def only_words(rows):
        assert rows["size"].min() > 0
        return fill(rows)

    monkeypatch.setattr(mixing, "_fill_cut_block", only_words)
    rows = [(i, None if i % 3 else "a b c", f"s{i % 2}") for i in range(600)]
    plan = mixing.mix_plan(spark.createDataFrame(rows, "doc_id long, text string, source string"), block_words=1000).collect()
    assert len(plan) == 600 and {r.repeats for r in plan if r.size == 0} == {1, 2}


def test_packing_places_every_token_once(docs, rows, no_docs):
    packed = packing.pack_documents(docs, lengths=(64, 256, 1024), group_pieces=30).toPandas()
    sizes = [len((r[1] or "").encode().split()) + 1 for r in rows]
    assert packed["n_tokens"].sum() == sum(sizes) and packed["n_tokens"].max() <= 1024
    for _, one in packed.groupby("sequence"):
        one = one.sort_values("place")
        assert one["place"].tolist() == [0, *one["n_tokens"].cumsum()[:-1]]
        used, length = one["n_tokens"].sum(), one["sequence_length"].iloc[0]
        assert length == min(n for n in (64, 256, 1024) if n >= used)
    assert packing.pack_documents(no_docs).count() == 0


def test_best_fit_takes_the_tightest_space():
    sequence, used = packing.best_fit([6, 5, 4, 3, 2], [10] * 11)
    assert used.tolist() == [10, 10] and sequence.tolist() == [0, 1, 0, 1, 1]


@pytest.mark.parametrize("block", [16, 8 * 1024 * 1024])
def test_token_files_round_trip(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(token_scan, "BLOCK_BYTES", block)
    random = np.random.default_rng(4)
    lengths = {"a": [0, 5, 0, 0, 70, 1], "b": [200], "c": [3, 9]}
    for name, sizes in lengths.items():
        tokens = np.concatenate([np.append(random.integers(1, 9, n), 0) for n in sizes])
        (tmp_path / f"{name}.bin").write_bytes((tokens[:-1] if name == "c" else tokens).astype("<u2").tobytes())
    (tmp_path / "empty.bin").write_bytes(b"")
    found = token_scan.count_document_tokens(token_scan.list_token_files(spark, str(tmp_path)), separator=0).orderBy("path", "document").collect()
    for name, sizes in lengths.items():
        own = [r for r in found if r.path.endswith(f"{name}.bin")]
        assert [r.n_tokens for r in own] == sizes and [r.document for r in own] == list(range(len(sizes)))
        assert [r.start for r in own] == [sum(sizes[:i]) + i for i in range(len(sizes))]
        assert [r.complete for r in own] == [True] * (len(sizes) - 1) + [name != "c"]


def test_trigram_queries():
    assert secrets.trigram_query("abcd(xy|z)?e") == [["abc", "bcd"]]
    assert secrets.trigram_query("(?i:pass|key)=") == [["ass", "pas", "ss="], ["ey=", "key"]]
    assert secrets.trigram_query("[a-f]+") == [] and secrets.trigram_query("(abc|d)") == []


def test_secret_spans(spark):
    # Made-up credentials; none of them opens anything.
    key = "AKIA" + "Z9" * 8
    cases = {
        f"é😀 {key} and password = 'abcdefgh'": f"access:3:{3 + len(key)},assign:{8 + len(key)}:{28 + len(key)}",
        "token=short secret: 0123456789": "assign:12:30",
        "API_KEY=" + "a1" * 16: "assign:0:40,hex:8:40",
        "xoxb-" + "1234567890-" * 3: "slack:0:38",
        "nothing here": "", "": "", None: "",
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(cases)], "doc_id long, text string, kind string")
    found = {r.doc_id: r for r in secrets.scan_secrets(docs).collect()}
    assert [found[i].spans for i in range(len(cases))] == list(cases.values())
    assert (found[0].n_access, found[0].n_assign, found[0].n_hex) == (1, 1, 0)
    assert found[3].base_sha256 == found[4].base_sha256 != found[1].base_sha256


def test_license_places_and_notices(spark):
    filler = "word " * 100
    cases = [
        ("Under the MIT License, under the mit\nlicense", (8, 2, 0, 4, "mit", "mit")),
        (filler + "CC-BY-NC 4.0 " + filler + "Apache License, Version 2.0", (210, 2, 100, 205, "apache-2,cc-by-nc", "apache-2,cc-by-nc")),
        ("the license under mit", (4, 0, None, None, "", "")),
        ("Licensed under the GNU General Public License", (7, 0, None, None, "", "gpl")),
        (None, (0, 0, None, None, "", "")), ("", (0, 0, None, None, "", "")),
    ]
    docs = spark.createDataFrame([(i, t, 1.0) for i, (t, _) in enumerate(cases)], "doc_id long, text string, score double")
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    for i, (_, expected) in enumerate(cases):
        assert tuple(found[i])[1:7] == expected
        assert (found[i].score > 0) == bool(expected[5])


def scan_plainly(text, phrases, notices):
    """Places of the phrases and labels of all templates, every block compared with every template."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places, labels, score = [], set(), 0.0
    for t in [*phrases, *notices]:
        own = re.findall(r"[a-z0-9]+", t.text.lower())
        found = [i for i in range(len(words)) if words[i:i + len(own)] == own] if t in phrases else []
        places += found
        shares = [len(set(words[i:i + 2 * len(own)]) & set(own)) / len(set(own)) for i in range(0, len(words), len(own))]
        shares = [share for share in shares if share >= t.contained - 1e-9]
        if found or (t in notices and shares):
            labels.add(t.label)
            score = max(score, *shares)
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels)), score


def test_licenses_of_any_length_equal_a_plain_scan(spark, sf_dir):
    long_phrase = licenses.Template("long", " ".join(f"clause{i}" for i in range(25)), 1.0)
    phrases, notices = [*licenses.PHRASES, long_phrase], licenses.NOTICES + licenses.TEXTS
    texts = [t.text for t in licenses.TEXTS]
    made = [" ".join(["filler"] * n + [text]) for n in (0, 18, 97, 300) for text in [*texts, long_phrase.text]]
    made += [texts[0] * 3, " ".join(["filler"] * 200_000 + [texts[1]]), None, "", "...", made[1], made[1]]
    given = [r["text"] for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("text").collect()]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(made + given)], "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.scan_licenses(docs, phrases=phrases, notices=notices).collect()}
    for i, text in enumerate(made + given):
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.labels, r.score) == scan_plainly(text, phrases, notices), i
    assert all("mit" in found[i].labels and "long" in found[i + 3].labels for i in range(0, 16, 4))
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_secrets_equal_a_plain_scan(spark, sf_dir):
    # Made-up credentials and runs that look like the start of one; none of them opens anything.
    jwt = ".".join(["eyJ" + "hbGciOi9" * 3, "eyJ" + "zdWIiOi9" * 3, "sIgN" * 5])
    made = ["eyJ" * 3_500_000, "eyJ" * 1000 + "." + "eyJ" * 1000 + ".x", f"({jwt}), {jwt}", "ghp_" * 100_000, "AKIA" * 50_000, "password" + " " * 300_000,
            "0123456789abcde " * 100_000, None, "", "token=" + "a" * 8, "token=" + "a" * 8]
    given = [r["text"] for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("text").collect()]
    texts = made + given
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(8)
    start = time.monotonic()
    found = {r.doc_id: r["spans"] for r in secrets.scan_secrets(docs).collect()}
    assert time.monotonic() - start < 120
    expressions = [(rule, re.compile(rule.pattern)) for rule in secrets.RULES]
    for i, text in enumerate(texts):
        spans = [(m.start(), n, f"{rule.kind}:{m.start()}:{m.end()}") for n, (rule, pattern) in enumerate(expressions)
                 for m in pattern.finditer(text or "") if len(m[rule.group]) >= rule.least]
        assert found[i] == ",".join(span for _, _, span in sorted(spans)), i
    assert found[2].count("jwt:") == 2
    assert secrets.scan_secrets(docs.limit(0)).count() == 0


def test_packing_is_near_the_cheapest_of_all(spark):
    lengths, random = (1000, 3000, 8000), np.random.default_rng(1)

    def cheapest(left, sequences=()):
        if not left:
            return sum(packing.sequence_cost(min(n for n in lengths if n >= used)) for used in sequences)
        piece, *rest = left
        joined = [cheapest(rest, (*sequences[:i], used + piece, *sequences[i + 1:])) for i, used in enumerate(sequences) if used + piece <= 8000]
        return min([*joined, cheapest(rest, (*sequences, piece))])

    paid, least = [], []
    for _ in range(100):
        pieces = random.integers(1, random.choice([900, 2000, 8000]), random.integers(1, 7))
        paid.append(sum(map(packing.sequence_cost, packing.pack_lengths(pieces, lengths)[1].tolist())))
        least.append(cheapest(pieces.tolist()))
    assert all(p >= q for p, q in zip(paid, least)) and sum(paid) < 1.005 * sum(least)


def test_opening_lengths_differ_by_what_the_first_piece_needs():
    random = np.random.default_rng(1)
    pieces = np.concatenate([random.integers(300, 700, 5000), random.integers(1100, 3000, 3000), random.integers(4100, 6000, 800)])
    sizes = np.array(packing.SEQUENCE_LENGTHS)
    common = []
    for least in sizes:
        room = np.maximum(least, sizes[np.searchsorted(sizes, np.arange(8193))])
        used = packing.best_fit(sorted(pieces.tolist(), reverse=True), room.tolist())[1]
        common.append(sum(packing.sequence_cost(int(n)) for n in sizes[np.searchsorted(sizes, used)]))
    assert sum(map(packing.sequence_cost, packing.pack_lengths(pieces)[1].tolist())) < min(common)


def test_held_out_accuracy(spark, sf_dir):
    docs, labels = spark.read.parquet(f"{sf_dir}/documents.parquet"), quality.read_labels(spark, sf_dir)
    scored = quality.quality_scores(docs, labels).where("held_out").join(labels, "doc_id").toPandas()
    assert len(scored) > 50 and (scored["predicted"] == scored["quality"]).mean() > 0.95
    named = language.predict_language(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    assert len(named) > 100 and (named["lang_pred"] == named["lang"]).mean() > 0.97


def test_rare_languages_are_learned(spark, monkeypatch):
    monkeypatch.setattr(language, "SAMPLE_DOCUMENTS", 40)
    docs = spark.createDataFrame([(i, f"some words {i}", "rare" if i < 8 else "common") for i in range(4000)], "doc_id long, text string, lang string")
    assert language.fit_language(docs)[1] == ["common", "rare"]


def test_classifiers_on_odd_rows(spark, docs, no_docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in quality.quality_scores(docs, none).collect()} == {1.0}
    assert quality.keep_good(docs, none).schema == docs.schema and quality.keep_good(no_docs, none).count() == 0
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(None, 1), (3, None)], "doc_id long, quality int")
    scores = quality.quality_scores(docs, labels).collect()
    assert len(scores) == docs.count() and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scores)
    named = language.predict_language(docs).join(docs.select("doc_id", "text").distinct(), "doc_id").collect()
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or "")) for r in named)
    numerals = spark.createDataFrame([(1, "½ ² 7 Ⅷ", "en"), (2, "½ a", "en"), (3, "a b", "en")], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in language.predict_language(numerals).orderBy("doc_id").collect()] == ["und", "en", "en"]
    assert language.predict_language(no_docs).count() == 0


def test_pipeline_stages_keep_columns_and_take_effect(spark, sf_dir):
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:3]:
        left = stage(spark, docs, sf_dir)
        assert left.schema == docs.schema
        sizes.append(left.count())
    assert max(sizes[1:]) < sizes[0]
    folder = os.path.join(work_root(spark).removeprefix("file:"), "moundkit")
    before = set(os.listdir(folder))
    packed = corpus_pipeline.run(spark, sf_dir)
    left, = set(os.listdir(folder)) - before
    assert left.startswith("packing-")
    assert packed.count() > 0.5 * sizes[0] and packed.where(F.col("place") + F.col("n_tokens") > F.col("sequence_length")).count() == 0
