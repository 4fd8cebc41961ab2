"""The operators against brute-force versions, on small made-up rows with odd ones among them."""

import functools
import hashlib
import os
import random
import re

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerkit.llm import (
    conversations, divergence, embedding_dedup, mixing, nearest, packing, pii, quality, queries, repeated_text, sharding, simhash, topk, toxicity,
)
from ledgerkit.llm import vectors as vectors_module
from ledgerkit.llm.components import connected_components

JOBS = [
    queries.remove_repeated_text, queries.mix_sources, queries.search_similar_vectors, queries.link_near_vectors,
    queries.find_personal_data, queries.pack_sequences, queries.score_toxicity, queries.link_near_documents,
    queries.score_quality, queries.shard_by_size, queries.find_nearest_vectors, queries.compare_sources,
]
#: Jobs whose rows are not those of the documents.
OTHER_ROWS = [
    queries.pack_sequences, queries.search_similar_vectors, queries.link_near_vectors, queries.find_nearest_vectors, queries.compare_sources,
]
# ``copies`` and ``shard`` clash with names that operators use themselves.
DOCS = "doc_id long, text string, lang string, source string, n_chars long, copies string, shard string"


def _words(seed, count):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(count))


@pytest.fixture(scope="module")
def texts():
    shared = _words(1, 60)
    edited = _words(2, 80)
    made = [_words(i, 5 + 7 * i) for i in range(3, 20)]
    return [None, "", " \n", "one", shared, shared, _words(30, 20) + shared, shared + _words(31, 20), edited,
            edited + " x", "same words " * 60, _words(32, 9000), *made,
            *(_words(40 + n, 20) + "-" * n + _words(50 + n, 20) for n in (300, 80, 95))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "en", "fr"][i % 3], [None, "a", "b"][i % 3], None, "c", "s") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], rows[4]], DOCS).repartition(3).cache()


@pytest.mark.parametrize("most", [2000, 0])
def test_repeated_text_is_removed_to_the_byte(docs, texts, monkeypatch, most):
    monkeypatch.setattr(repeated_text, "MOST_SEGMENTS", most)  # 0: all by longer shared parts
    length, raws = 80, [(t or "").encode() for t in [*texts, texts[4], texts[4]]]
    seen = {}
    for raw in raws:
        for at in range(len(raw) - length + 1):
            seen[raw[at : at + length]] = seen.get(raw[at : at + length], 0) + 1
    expected = {}
    for doc_id, raw in enumerate(raws[: len(texts)]):
        gone = np.zeros(len(raw), bool)
        for at in range(len(raw) - length + 1):
            if seen[raw[at : at + length]] > 1:
                gone[at : at + length] = True
        expected[doc_id] = (len(raw), int(gone.sum()), bytes(b for b, g in zip(raw, gone) if not g))
    got = repeated_text.without_repeated_text(docs, length).collect()
    assert len(got) == len(raws)
    for row in got:
        assert (row["n_bytes"], row["n_removed"], bytes(row["kept"])) == expected[row["doc_id"]]


def test_segments_with_colliding_hashes_are_told_apart(monkeypatch):
    monkeypatch.setattr(repeated_text.HashedBytes, "part", lambda self, start, length: np.zeros(len(start), np.uint64))
    shared = _words(8, 60)[:150]
    raws = [(begin + shared + end).encode() for begin, end in [("a" * 30, "b" * 30), ("a" * 30, "b" * 30), ("a" * 30, "c" * 30)]]
    found = repeated_text._segments(pd.DataFrame({"raw": raws, "key": [1, 2, 3], "tag": [0, 0, 0]}), 200)
    assert found["content"].nunique() == 1
    first, copy, other = (set(part["proof"]) for _, part in found.groupby("key"))
    assert first == copy and not first & other


def test_mix_meets_its_targets(spark):
    rows = [(i, " ".join(["w"] * (1 + i * 37 % 90)), ["a", "b", "c", None][min(i % 9, 3)]) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.mixing_plan(docs)
    size = {k: sum(len(t.split()) for _, t, s in rows if s == k) for k in ("a", "b", "c", None)}
    target, open_ones, left = {}, dict(zip(size, (5, 2, 1, 5))), 1.5 * sum(size.values())
    while True:  # what is over a limit goes to the others by weight
        share = {k: left * w / sum(open_ones.values()) for k, w in open_ones.items()}
        full = [k for k in share if share[k] > 2 * size[k]]
        if not full:
            break
        for k in full:
            target[k] = 2.0 * size[k]
            left -= target[k]
            del open_ones[k]
    target |= share
    taken = mixing.with_copies(docs, plan).withColumn("size", mixing.word_count(F.col("text")))
    got = {r["source"]: r for r in taken.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("n"), F.max("copies").alias("most")).collect()}
    for source, row in got.items():
        assert abs(row["n"] - target[source]) <= 5 and row["most"] <= 2
    again = mixing.with_copies(docs, mixing.mixing_plan(docs)).select("doc_id", "copies").collect()
    assert sorted(again) == sorted(taken.select("doc_id", "copies").collect())


def test_a_small_source_with_a_very_long_document_meets_its_target(spark):
    sizes = [20_000, *(11 + i * 53 % 400 for i in range(60))]
    rows = [(i, "w " * n, "a") for i, n in enumerate(sizes)] + [(1000 + i, "w " * 300, "b") for i in range(300)] + [(1000, "w " * 300, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for seed in (1, 2, 3):  # which put the long document at different places
        plan = mixing.mixing_plan(docs, weights=(1, 4), growth=0.4, seed=seed)
        taken = mixing.with_copies(docs, plan, seed=seed).groupBy("source").agg(F.sum(F.col("copies") * F.size(F.split(F.trim("text"), " "))).alias("n"))
        target = {r["source_key"]: r["target"] for r in plan.collect()}
        for source, words in taken.collect():
            assert abs(words - target["=" + source]) <= (1 if source == "a" else 150), (seed, source)


def test_short_documents_are_sampled_less_often(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "repeat('w ', if(id % 2 = 0, 10, 90)) AS text", "'a' AS source")
    taken = mixing.with_copies(docs, mixing.mixing_plan(docs, growth=0.5)).groupBy(F.col("doc_id") % 2).agg(F.avg("copies")).collect()
    share = dict(map(tuple, taken))
    assert abs(share[0] / share[1] - 0.2) < 0.03  # a document of 10 words against the typical 50


def test_top_k_is_exact_with_ties(spark):
    rng = np.random.default_rng(1)
    rows = rng.integers(-3, 4, (300, 5))
    vectors = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, vector array<long>")
    got = topk.top_k(vectors.where("vec_id % 20 = 0"), vectors, 7).orderBy("query_id", "rank").collect()
    scores = rows @ rows.T
    expected = [(q, n + 1, v, int(scores[q, v])) for q in range(0, 300, 20)
                for n, v in enumerate(sorted(set(range(300)) - {q}, key=lambda v: (-scores[q, v], v))[:7])]
    assert [tuple(r) for r in got] == expected


def test_repeated_queries_ask_once_and_rounds_change_nothing(spark, monkeypatch):
    rows = [(i % 30, [i % 30, 1]) for i in range(60)] + [(None, [5, 5]), (31, [1, 2, 3])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    distinct = vectors.distinct()
    whole = topk.top_k(vectors, distinct, 3).collect()
    assert len(whole) == 90 and {r["vec_id"] for r in whole if r["query_id"] == 3} == {27, 28, 29}
    monkeypatch.setattr(vectors_module.query_rounds, "__defaults__", (7,))
    assert sorted(topk.top_k(vectors, distinct, 3).collect()) == sorted(whole)


def test_nearest_neighbours_are_found_with_their_true_distance(spark):
    rng = np.random.default_rng(8)
    rows = rng.normal(size=(20, 24))[rng.integers(0, 20, 600)] + 0.3 * rng.normal(size=(600, 24))
    rows[1] = rows[0]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0, 2.0]]
    vectors = spark.createDataFrame(list(enumerate([*rows.tolist(), *odd])), "vec_id long, vector array<double>")
    got = {}
    for r in nearest.nearest(vectors.where("vec_id % 10 = 0"), vectors, 5).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["distance"]))
    found = 0
    assert sorted(got) == list(range(0, 600, 10)) and got[0][0] == (1, 0.0)
    for query, answers in got.items():
        distances = np.sqrt(((rows - rows[query]) ** 2).sum(1))
        assert len(answers) == 5 and all(abs(distances[v] - d) < 1e-12 for v, d in answers)
        found += len({v for v, _ in answers} & {v for v in np.argsort(distances, kind="stable") if v != query and distances[v] <= answers[-1][1]})
        found -= 5 * (np.partition(np.delete(distances, query), 4)[4] < answers[-1][1] - 1e-12)
    assert found >= 0.95 * 5 * len(got)


def test_near_vectors_are_counted_and_joined(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 16))
    near = np.concatenate([base, base[:15] + 0.05 * rng.normal(size=(15, 16)), np.repeat(base[:1], 5, 0) * 2, base[1:2], base[1:2]])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    rows = [(i, v) for i, v in enumerate([*near.tolist(), *odd])]
    got = {r["vec_id"]: r for r in embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    units = near / np.linalg.norm(near, axis=1, keepdims=True)
    links = units @ units.T >= 0.9
    reach = np.linalg.matrix_power(links.astype(float), 8) > 0
    for i in range(len(near)):
        assert got[i]["n_links"] == links[i].sum() - 1 and got[i]["component_id"] == np.flatnonzero(reach[i])[0]
    assert all((got[i]["n_links"], got[i]["component_id"]) == (0, i) for i in range(len(near), len(rows)))


def test_dense_groups_of_vectors_are_linked_with_each_other(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "AUDITED", 0)  # the search itself must find the links
    rng = np.random.default_rng(6)
    centres = np.eye(16)[[0, 0, 5]] + 0.28 * np.eye(16)[[1, 2, 6]]  # the first two at a cosine of 0.93
    rows = np.repeat(centres, 30, 0) + 0.01 * rng.normal(size=(90, 16))
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = units @ units.T >= 0.9
    vectors = spark.createDataFrame([(i, v) for i, v in enumerate(rows.tolist())], "vec_id long, embedding array<double>")
    got = sorted(map(tuple, embedding_dedup.near_duplicates(vectors).select("vec_id", "n_links", "component_id").collect()))
    assert got == [(i, links[i].sum() - 1, 0 if i < 60 else 60) for i in range(90)]


def test_lists_full_of_links_are_enlarged(spark):
    edges = [(1, b, 0.99 - b / 1000, True, 10) for b in range(2, 40)] + [(2, b, 0.95 if b < 12 else 0.5, True, 10) for b in range(3, 40)]
    lists = embedding_dedup._top(spark.createDataFrame(edges, embedding_dedup._EDGES), 0.9).groupBy("a").agg(F.count("*"), F.max("room"))
    assert sorted(map(tuple, lists.collect())) == [(1, 20, 20), (2, 10, 10)]


def test_rare_links_are_audited_and_found_or_missed_with_an_error(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "AUDITED", 4)  # grows until it has seen the few links
    rng = np.random.default_rng(13)
    rows = rng.normal(size=(300, 32))
    rows[[7, 170, 211]] = rows[[90, 12, 55]] + 0.1 * rng.normal(size=(3, 32))
    vectors = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    same = vectors.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    assert embedding_dedup._audit_links(same, 0.9).count() == 6
    linked = embedding_dedup.near_duplicates(vectors).where("n_links > 0").select("vec_id", "component_id").collect()
    assert sorted(map(tuple, linked)) == [(7, 7), (12, 12), (55, 55), (90, 7), (170, 12), (211, 55)]
    monkeypatch.setattr(embedding_dedup, "_top", lambda edges, threshold: edges.where("false"))  # a search that finds nothing
    with pytest.raises(RuntimeError, match="0.0% of the audited links"):
        embedding_dedup.near_duplicates(vectors, most_rounds=1)


def test_personal_data_spans_and_masks(spark):
    # Made-up addresses and numbers; the card and account numbers are the usual test values.
    rows = [(0, "mail é𝒳 a@b.com_x@y.org, 1.2.3.4 and 300.1.1.1 or 4111 1111-1111 1111; 4111 1111 1111 1112"),
            (1, None), (2, ""), (3, "+1 (988) 555-2485 and GB82 WEST 1234 5698 7654 32, not GB83 WEST 1234 5698 7654 32"),
            (4, "password=e3b3ed3cc8548923d6 but e3b3ed3cc8548923d6"), (5, "a" * 50_000 + "1" * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r[0]: r[1] for r in pii.personal_spans(docs).select("doc_id", pii.spans_text(F.col("spans"))).collect()}
    at = rows[0][1].index
    assert found[0] == f"email:{at('a@')}:{at('_x')},email:{at('_x')}:{at(', 1')},ip:{at('1.2')}:{at(' and')},card:{at('4111')}:{at(';')}"
    assert (found[1], found[2], found[5]) == ("", "", "")
    masked = {r["doc_id"]: r["text"] for r in pii.masked(docs).collect()}
    assert masked[0].startswith("mail é𝒳 [email][email], [ip] and 300.1.1.1 or [card];") and masked[1] is None
    assert masked[3] == "[phone] and [iban], not GB83 WEST 1234 5698 7654 32"
    assert masked[4] == "password=[credential] but e3b3ed3cc8548923d6"


def test_packed_pieces_give_the_ids_back_without_padding(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.expandvars(queries.TOKENIZER))
    pieces = packing.packed(docs, queries.TOKENIZER).toPandas()
    for _, part in pieces.groupby("sequence_id"):
        part = part.sort_values("offset")
        total = part["length"].sum()
        assert part["offset"].tolist() == [0, *part["length"].cumsum()[:-1]] and total & (total - 1) == 0 and total <= 2048
    for doc_id, text in enumerate(texts):
        part = pieces[pieces["doc_id"] == doc_id].sort_values("start")
        if doc_id != 4:  # which is there three times
            ids = np.frombuffer(b"".join(part["token_ids"]), "<u4").tolist()
            assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_factorization_machine_learns_what_terms_mean_together():
    rng = np.random.default_rng(3)
    rows = rng.random((4000, 12)) < 0.3
    labels = (rows[:, 0] & rows[:, 1]).astype(int)  # either alone is harmless
    terms = [np.flatnonzero(r).astype(np.int32) for r in rows]
    model = toxicity.FactorizationMachine.fit(terms[:3000], labels[:3000])
    place = {s: i for i, s in enumerate(model.slots.tolist())}
    scores = np.array([model.score(np.array([place[t] for t in ts if t in place], int)) for ts in terms[3000:]])
    assert ((scores > 0.5) == labels[3000:]).mean() > 0.98


def test_fingerprints_follow_their_definition():
    text = "One two THREE É four\tfive"
    words = ["one", "two", "three", "É", "four", "five"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(4)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2)
    assert simhash.text_fingerprint(text) % (1 << 64) == expected
    assert simhash.text_fingerprint("A b") % (1 << 64) == xxhash.xxh64_intdigest(b"a b", 42)
    assert simhash.text_fingerprint(None) == simhash.text_fingerprint(" \n") == 0


def test_fingerprints_link_within_the_distance(spark):
    rng = np.random.default_rng(4)
    prints = rng.integers(-(1 << 63), (1 << 63) - 1, 60)
    for _ in range(3):
        prints = np.unique(np.concatenate([prints, prints[:30] ^ (1 << rng.integers(0, 63, 30)) ^ (1 << rng.integers(0, 63, 30))]))
    near = np.bitwise_count(prints[:, None] ^ prints) <= 2
    a, b = np.nonzero(np.ones_like(near))
    assert np.array_equal(simhash.within_distance(prints[a], prints[b], 2), near.ravel())
    roots = {r["fingerprint"]: r["root"] for r in simhash.near_duplicate_classes(spark.createDataFrame([(int(p),) for p in prints], "fingerprint long")).collect()}
    reach = np.linalg.matrix_power(near.astype(float), 16) > 0
    got = np.array([roots.get(int(p), int(p)) for p in prints])
    assert np.array_equal(got[:, None] == got, reach)


def test_one_document_of_each_group_stays(docs, texts):
    left = simhash.one_of_each_group(docs)
    assert left.columns == docs.columns
    ids = sorted(r["doc_id"] for r in left.collect())
    assert len(ids) == len(set(ids)) and 4 in ids and 5 not in ids and 0 in ids and 1 not in ids


def test_rows_without_or_with_reused_doc_ids_stay_once_a_group(spark):
    a, b, c, d, e = (_words(60 + i, 40) for i in range(5))
    rows = [(None, a), (None, a), (None, b), (7, c), (7, d), (7, d), (None, d), (8, e), (7, e), (None, None), (9, "")]
    left = simhash.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, left), key=str) == sorted([(None, a), (None, b), (7, c), (7, d), (7, e), (9, "")], key=str)


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100)] + [(1000, i) for i in range(1001, 1100)] + [(5, 5), (1, 0)]
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    roots = {r["node"]: r["root"] for r in rows}
    assert len(roots) == 201 and len({roots[i] for i in range(101)}) == 1 and len(set(roots.values())) == 2


def test_additive_model_learns_an_interaction():
    rng = np.random.default_rng(5)
    x = rng.random((4000, 4))
    y = (x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)
    model = quality.AdditiveModel.fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95
    assert len(quality.text_features(None)) == len(quality.FEATURES)


def test_shards_hold_equal_bytes_and_keep_copies(spark):
    rows = [(i, "x" * (i * 7919 % 400) + str(i % 900), f"l{i % 3}", None if i % 2 else f"s{i % 5}") for i in range(3000)]
    got = sharding.sharded(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), 8).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and (sizes.max() - sizes.min()) / sizes.mean() < 0.01
    assert got.groupby(["text_crc32", "size"])["shard"].nunique().max() == 1
    for _, part in got.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))


def _plain_splits(points, first, last, shards):
    """The shard of each point by sorting every node along its widest dimension and cutting it at the median of bytes."""
    if last - first == 1:
        shards |= {p["text_hash"]: first for p in points}
        return
    low = {d: min(p[d] for p in points) for d in sharding.DIMENSIONS}
    width = {d: max(p[d] for p in points) - low[d] for d in sharding.DIMENSIONS}
    widest, middle = max(width, key=width.get), (first + last) // 2
    points.sort(key=lambda p: (int((p[widest] - low[widest]) / (width[widest] or 1) * 65535), p["text_hash"] % (1 << 32)))
    wanted = sum(p["bytes"] for p in points) * (middle - first) / (last - first)
    cut = 0
    while wanted >= points[cut]["bytes"]:
        wanted, cut = wanted - points[cut]["bytes"], cut + 1
    _plain_splits(points[:cut], first, middle, shards)
    _plain_splits(points[cut:], middle, last, shards)


def test_shards_are_split_at_the_medians_of_bytes(spark):
    rng = random.Random(12)
    points = [{"text_hash": rng.getrandbits(63) - (1 << 62), "bytes": rng.randint(1, 900), **{d: rng.choice([0.0, rng.random()]) for d in sharding.DIMENSIONS}}
              for _ in range(3000)]
    table = spark.createDataFrame(points, "text_hash long, bytes long, length double, language double, origin double")
    expected = {}
    _plain_splits(points, 0, 6, expected)
    assert {r[0]: r[1] for r in table.select("text_hash", sharding.split_by_medians(table, [], 6)).collect()} == expected


def test_heavy_texts_and_giant_copies_leave_shards_equal(spark):
    rows = [(i, _words(i, 1 + i * i % 900), f"l{i % 3}", f"s{i % 5}") for i in range(400)] + [(1000 + i, "giant copy " * 20, None, None) for i in range(3000)]
    got = sharding.sharded(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), 4).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == len(rows) and (sizes.max() - sizes.min()) / sizes.mean() < 0.01
    assert got[got["doc_id"] < 1000].groupby("text_crc32")["shard"].nunique().max() == 1


@pytest.mark.parametrize("rows", ["none", "odd"])
def test_jobs_take_empty_and_odd_tables(spark, docs, workdir, rows):
    keep = F.lit(rows == "odd")
    docs.where(keep).write.parquet(workdir + "/documents.parquet")
    spark.createDataFrame([(3, 1, 0), (4, 0, None), (5, None, 1), (6, 1, 1)], "doc_id long, quality int, toxic int").where(keep).write.parquet(workdir + "/labels.parquet")
    spark.createDataFrame([(0, None), (20, [1.0, 0.5]), (21, [1.0, 0.5]), (40, [None, 1.0])], "vec_id long, embedding array<float>").where(keep).write.parquet(workdir + "/embeddings.parquet")
    for job in JOBS:
        count = job(spark, workdir).count()
        if rows == "none":
            assert count == 0, job.__name__
        elif job not in OTHER_ROWS:
            assert count == docs.count(), job.__name__


def test_base_patterns_match_their_plain_forms(spark, data_dir):
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "phone": r"\+[0-9][ ().0-9-]+[0-9]"}
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).select("doc_id", "text")
    found = {r["doc_id"]: r["spans"] for r in pii.personal_spans(docs).collect()}
    for row in docs.collect():
        for kind, pattern in plain.items():
            spans = [(s["start"], s["end"]) for s in found[row["doc_id"]] if s["kind"] == kind]
            every = [m.span() for m in re.finditer(pattern, row["text"] or "")]
            assert set(spans) <= set(every) and (kind != "email" or spans == every)


def test_sources_are_compared_as_by_hand(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_CELLS", 40)  # several blocks of terms
    rng = random.Random(9)
    words = ["a", "B", "é", "É", "zz", *(f"{a}{b}" for a in "klmnop" for b in "xyzw")]
    rows = [(" 1-".join(rng.choices(words[i % 7 :], k=i % 40)), [None, "en"][i % 2], ["p", "q", "r", None, "", "s"][i % 6]) for i in range(240)]
    rows += [(None, "en", "empty"), ("", "xx", "alone"), ("rare word", "yy", "u"), ("rare", "yy", "v")]
    got = {tuple(r)[:4]: (r["value"], r["rank"]) for r in divergence.source_divergence(spark.createDataFrame(rows, "text string, lang string, source string"), 5, 3).collect()}
    expected, groups, in_docs = {}, {}, {}
    for text, lang, source in rows:
        terms = re.findall("[A-Za-z\u0080-\U0010ffff]+", text or "")
        terms = [t.lower() if t.isascii() else t for t in terms]
        uses = groups.setdefault(lang or "", {}).setdefault(source or "", {})
        for term in terms:
            uses[term] = uses.get(term, 0) + 1
        for term in set(terms):
            in_docs[lang or "", term] = in_docs.get((lang or "", term), 0) + 1
    for lang, sources in groups.items():
        kept = [t for (of, t), n in in_docs.items() if of == lang and n >= 5]

        def shares(*uses):
            counts = {t: sum(u.get(t, 0) for u in uses) for t in kept}
            return {t: 1 + 10**9 * (n + 2) // (sum(counts.values()) + 2 * len(kept)) for t, n in counts.items()}

        def distance(p, q, t):
            return (p[t] - q[t]) ** 2 // (p[t] + q[t])

        usual, own = shares(*sources.values()), {s: shares(u) for s, u in sources.items()}
        for source, p in own.items():
            pairs = sorted((-sum(distance(p, q, t) for t in kept), other) for other, q in own.items() if other != source)
            terms = sorted((-distance(p, usual, t), t.encode()) for t in kept if sources[source].get(t) and p[t] > usual[t])[:3]
            expected |= {(lang, source, "pair", item): (-value, n + 1) for n, (value, item) in enumerate(pairs)}
            expected |= {(lang, source, "term", item.decode()): (-value, n + 1) for n, (value, item) in enumerate(terms)}
    assert got == expected


def test_empty_quadrants_cost_what_their_terms_would():
    rng = np.random.default_rng(10)
    counts = rng.integers(1, 9, (1100, 300)) * (rng.random((1100, 300)) < 0.002)
    unused = rng.integers(10, 10**6, 1100)
    shares = np.where(counts > 0, unused[:, None] + 1000 * counts, unused[:, None])
    seen = 0
    for first, second, sums in divergence.pair_distances(counts, shares, unused):
        for a, b in ((0, 0), (3, 7), (-1, -2)):
            p, q = shares[first][a], shares[second][b]
            assert sums[a, b] == ((p - q) ** 2 // (p + q)).sum()
        seen += sums.size
    assert seen == sum(min(512, 1100 - a) * min(512, 1100 - b) for a in (0, 512, 1024) for b in (0, 512, 1024) if a <= b)


def _plain_repair(codes):
    """The cheapest edits by trying everything, for the codes of a short conversation."""
    follows = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}

    @functools.cache
    def rest(at, state, inserted):
        options, due = [(0, "")] if at == len(codes) and state in (0, 3) else [], 3 if state == 2 else 2
        steps = [("I", at, due, 2)] if inserted < 3 else []
        if at < len(codes):
            role, fault = codes[at]
            steps.append(("D", at + 1, state, 3))
            if fault in ".t":
                steps.append(("R", at + 1, due, 2 + (fault == "t")))
                if (state, role) in follows:
                    steps.append(("K", at + 1, follows[state, role], int(fault == "t")))
        for letter, on, after, cost in steps:
            more = rest(on, after, inserted + 1 if letter == "I" else 0)
            if more:
                options.append((cost + more[0], letter + more[1]))
        return min(options, default=None)

    return rest(0, 0, 0)


@pytest.mark.parametrize("block", [256, 3])
def test_cheapest_edits_match_trying_everything(monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    rng = random.Random(11)
    for size in (*range(12), *[9] * 200):
        codes = [rng.choice("suuaaax") + rng.choice(".....tbd") for _ in range(size)]
        assert conversations.cheapest_edits("".join(codes)) == _plain_repair(tuple(codes)), codes


def test_conversations_are_repaired(spark):
    # Made-up turns: sound, faulty in every way, without numbers, and hopeless.
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello.\n "),
            (2, 5, "user", "One."), (2, 5, "user", "One."), (2, 7, "user", "and"), (2, 8, "assistant", " "),
            (3, None, None, None), (3, None, "assistant", "Yes!"), (None, 4, "tool", "x.")]
    ordered = conversations.ordered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    audits = conversations.audited(ordered)
    found = {r["conv_id"]: tuple(r)[1:] for r in audits.collect()}
    assert found == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (1, 1, 1, 1, 2, 9, "KDRD"), 3: (0, 1, 0, 0, 1, 5, "DIK"), None: (0, 0, 0, 0, 0, 3, "D")}
    texts = [tuple(r) for r in conversations.repaired(ordered, audits).orderBy("conv_id", "position").collect()]
    assert texts == [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello.\n "),
                     (2, 0, "user", "One."), (2, 1, "assistant", "and"), (3, 0, "user", ""), (3, 1, "assistant", "Yes!")]
    digests = {r[0]: r[1] for r in conversations.repaired_digests(ordered, audits).collect()}
    assert digests[3] == hashlib.sha256(b"user:\nassistant:Yes!").hexdigest() and digests[None] == hashlib.sha256(b"").hexdigest()
    assert conversations.audited(conversations.ordered_turns(ordered.where("false"))).count() == 0


@pytest.mark.parametrize("job,label,folds,fold", [(queries.score_toxicity, "toxic", 5, 0), (queries.score_quality, "quality", 4, 2)])
def test_scores_do_not_depend_on_held_out_labels(spark, data_dir, workdir, job, label, folds, fold):
    base = os.path.join(data_dir, "sf0.001")
    labels = spark.read.parquet(base + "/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold
    scores = []
    for name, changed in (("given", F.col(label)), ("turned", F.when(held_out, 1 - F.col(label)).otherwise(F.col(label)))):
        folder = f"{workdir}/{name}"
        spark.read.parquet(base + "/documents.parquet").write.parquet(folder + "/documents.parquet")
        labels.withColumn(label, changed.cast("int")).write.parquet(folder + "/labels.parquet")
        scores.append({r["doc_id"]: (r["held_out"], r["score"], r["predicted"]) for r in job(spark, folder).collect()})
    assert scores[0] == scores[1] and {held for held, _, _ in scores[0].values()} == {True, False}
