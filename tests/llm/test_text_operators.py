"""Text operators against plain versions over small rows made up for these tests."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from msgflow.llm import mixing, quality, sharding, shingle_join, substring_dedup

WORD = "[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, owner string"


def made_up_texts() -> list:
    rng = random.Random(3)
    words = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(900)]
    base = [rng.choices(words, k=120) for _ in range(6)]
    texts = [" ".join(b) for b in base]
    texts += [texts[0], texts[0].upper().lower(), texts[1].replace(" ", "\n", 3)]
    near = base[2][:]
    near[60] = "changed"
    passage = rng.choices(words, k=41)
    texts += [" ".join(near), " ".join(rng.choices(words, k=30) + passage + rng.choices(words, k=9)),
              " \t".join(passage + rng.choices(words, k=5)), " ".join(passage[:35] * 2), "a b\x0bc", "a B c", "a", " \n ", "", None,
              "\xa0 nbsp is no space", "x " * 4000]
    # A large group of near copies of one text, each with a word of its own.
    texts += [" ".join([*base[3][:i + 4], f"own{i}", *base[3][i + 5:]]) for i in range(60)]
    return texts


@pytest.fixture(scope="module")
def rows():
    texts = made_up_texts()
    rows = [(i * 3 - 5, t, ["en", None][i % 2], f"s{i % 3}", 1, "x") for i, t in enumerate(texts)]
    return [*rows, rows[0], (None, texts[0], None, None, None, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


def test_repeated_passages_are_cut(docs, rows):
    texts = {r[0]: re.findall(WORD, r[1] or "") for r in rows if r[0] is not None}
    found = Counter(tuple(w[i:i + 35]) for w in texts.values() for i in range(len(w) - 34))
    got = substring_dedup.remove_duplicates(docs.withColumn("_at", F.lit("own"))).collect()
    assert {row._at for row in got} == {"own"}
    assert len(got) == len(rows)
    for row in got:
        if row.doc_id is None:
            assert row.n_removed == 0
            continue
        words = texts[row.doc_id]
        gone = {j for i in range(len(words) - 34) if found[tuple(words[i:i + 35])] > 1 for j in range(i, i + 35)}
        assert (row.n_words, row.n_removed) == (len(words), len(gone))
        assert re.findall(WORD, row.text or "") == [w for j, w in enumerate(words) if j not in gone]
        assert {j for f in row.factors for j in range(f.start, f.start + f.length)} == gone
        for f in row.factors:
            assert texts[f.ref_id][f.ref_start:f.ref_start + f.length] == words[f.start:f.start + f.length]


@pytest.mark.parametrize("chunk", [256, 8])
def test_similar_documents_match_all_pairs(docs, rows, chunk):
    sets = {}
    for doc_id, text, *_ in rows:
        words = re.findall(WORD, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}
    ids = sorted(i for i in sets if i is not None)
    component = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if component[b] < component[a] and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[a], changed = component[b], True
    got = shingle_join.similar_documents(docs, chunk=chunk).collect()
    assert len(got) == len(rows)
    for row in got:
        if row.doc_id is not None:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), component[row.doc_id])


def _linked(spark, monkeypatch, sets, most):
    """Component of each linked set, found by tasks of at most so many sets."""
    search = shingle_join._searched

    def counted(rows, percent):
        assert (rows.groupBy("chunk").count().agg(F.max("count")).first()[0] or 0) <= most
        return search(rows, percent)

    monkeypatch.setattr(shingle_join, "_searched", counted)
    frame = spark.createDataFrame(sets, "key long, n int, shingles array<long>")
    return {r.node: r.component for r in shingle_join.linked_classes(frame, chunk=20).collect()}


def test_sets_with_only_a_template_in_common_are_not_grouped(spark, monkeypatch):
    # Sets that share 80 of 100 shingles have a similarity of 2/3; the first 80 sets are pairs that share 95.
    own = lambda i: range(1000 + 20 * (i // 2), 1015 + 20 * (i // 2)) if i < 80 else ()
    sets = [(i, 100, [*range(80), *own(i)]) for i in range(600)]
    assert _linked(spark, monkeypatch, sets, 60) == {i: i - i % 2 for i in range(80)}


def test_tasks_stay_small_when_few_sets_link_all_others(spark, monkeypatch):
    sets = [(i, 80 if i < 10 else 95 + i % 12, [*range(80)]) for i in range(600)]
    assert _linked(spark, monkeypatch, sets, 80) == dict.fromkeys(range(600), 0)


def test_sets_in_many_batches_come_back_once(spark, monkeypatch):
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(words), " ".join([*words[:-1], "other"])] * 40
    found = []
    search = shingle_join.repeated_grams
    monkeypatch.setattr(shingle_join, "repeated_grams", lambda *a, **k: found.append(search(*a, **k)) or found[0])
    monkeypatch.setattr(shingle_join, "materialize", lambda df, name: df)
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    try:
        docs = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
        sets = shingle_join._shared_sets(docs, "text", 5, 75, 6).collect()
        held = found[0].groupBy("owner").agg(F.sum(F.size("at")).alias("n")).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert [len(s.shingles) for s in sets] == [195, 195]
    assert len(held) == 2 and all(r.n <= 2 * 196 for r in held)


def test_quality_counts(docs, rows):
    field = quality.Field([1.0] + [0.0] * (quality.N_MEASURES - 1), quality.np.zeros((2, 2)))
    texts = {r[0]: r[1] or "" for r in rows if r[0] is not None}
    for row in quality.judge(docs, field).where("doc_id IS NOT NULL").collect():
        text = texts[row.doc_id]
        words, lines = re.findall(WORD, text), [x for x in text.split("\n") if re.search(WORD, x)]
        runs = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        again = {j for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert tuple(row[c] for c in quality.COUNTS) == want
        assert row.kept == (len(words) >= 50 and 100 * len(again) <= 50 * len(words))


def test_field_learns_to_keep_prose(spark):
    rng = random.Random(5)
    prose = lambda: "\n".join(" ".join(rng.choices(["some", "plain", "words", "of", "prose."], k=3)
                                       + [f"n{chr(97 + rng.randrange(26))}{rng.random():.3f}"[:3] for _ in range(9)]) for _ in range(8))
    menu = lambda: "\n".join(" | ".join(f"L{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}" for _ in range(12)) for _ in range(8))
    docs = spark.createDataFrame([(i, prose() if i % 2 else menu()) for i in range(200)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(None, 1)], "doc_id long, quality int")
    field = quality.train_field(docs, labels)
    wrong = quality.judge(docs, field).where("doc_id >= 100 AND (content_share >= 0.5) <> (doc_id % 2 = 1)").count()
    assert wrong <= 2
    assert quality.judge(docs, quality.train_field(docs, labels.where("quality = 1"))).where("content_share < 1").count() == 0


def test_mix_shares_shortages_among_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", "1", 100), ("a", "y", "2", 1000), ("b", "x", "3", 1000)],
                                   "domain string, lang string, source string, tokens long")
    weights = {"a": 1.0, "b": 1.0, "a/x": 1.0, "a/y": 1.0, "b/x": 1.0}
    got = {r.source: r.budget for r in mixing.leaf_budgets(leaves, 1000.0, weights, 1).collect()}
    assert got == pytest.approx({"1": 100, "2": 400, "3": 500})
    got = {r.source: r.budget for r in mixing.leaf_budgets(leaves, 2050.0, weights, 1).collect()}
    assert got == pytest.approx({"1": 100, "2": 950, "3": 1000}) or got == pytest.approx({"1": 100, "2": 925, "3": 1000}) or (
        sum(got.values()) == pytest.approx(2050) and got["3"] == 1000)


def test_mix_takes_prefixes_within_budgets(docs):
    taken = mixing.mix(docs, F.lit("all"), max_epochs=3).collect()
    assert taken and taken[0].asDict().keys() == set(docs.columns)
    assert mixing.mix(docs, F.lit("all"), max_epochs=1, budget=1e12).count() == docs.count()
    assert mixing.mix(docs, F.lit("all"), max_epochs=2, budget=1e12).count() == 2 * docs.count()


def test_slots_move_only_as_needed():
    sizes = [(i, 100 + i % 7, 1) for i in range(400)]
    placed = sharding.place_slots(sizes, 4)
    assert sharding.rebalance(placed, sizes, 4) == placed
    grown = sharding.rebalance(placed, sizes, 5)
    moved = [s for s in placed if grown[s] != placed[s]]
    assert len(moved) <= 85 and sum(grown[s] != 4 for s in moved) <= 3
    load = Counter()
    for slot, size, _ in sizes:
        load[grown[slot]] += size
    assert max(load.values()) - min(load.values()) <= 0.011 * sum(load.values()) / 5 + 107


def test_shards_hold_every_row_once(docs, tmp_path):
    sizes = sharding.slot_sizes(docs)
    slots = sharding.save_map(docs.sparkSession, sharding.place_slots(sizes, 4), sizes, str(tmp_path / "map"), 1)
    got = sharding.numbered(sharding.write_shards(docs, slots, str(tmp_path / "data")), slots).collect()
    assert len(got) == docs.count()
    for shard in range(4):
        places = sorted(r.slot for r in got if r.shard == shard)
        assert places == list(range(len(places)))


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert substring_dedup.remove_duplicates(none).count() == 0
    assert shingle_join.similar_documents(none).count() == 0
    assert mixing.mix(none).count() == 0
    field = quality.train_field(none, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality.judge(none, field).count() == 0


def test_digest_of_kept_words(spark, tmp_path):
    spark.createDataFrame([(1, " a\tb "), (2, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r.kept_sha256 for r in substring_dedup.deduplicated_digest(spark, str(tmp_path)).collect()}
    assert got == {1: hashlib.sha256(b"a b").hexdigest(), 2: hashlib.sha256(b"").hexdigest()}


def test_factors_reach_as_far_as_they_can():
    # Phrases 0-4 stand at one place of the reference, 1-9 at another and 3-6 at a third.
    places = [(at, ref) for ref, span in ((1, range(5)), (2, range(1, 10)), (3, range(3, 7))) for at in span]
    at, ref = np.array(places).T
    found = substring_dedup.factor(at, ref, np.full(len(at), 100), 35)
    assert [(f["start"], f["length"], f["ref_id"], f["ref_start"]) for f in found] == [(0, 39, 1, 100), (5, 39, 2, 105)]
