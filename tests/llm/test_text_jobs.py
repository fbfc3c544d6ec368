"""Text operators against plain versions of themselves, on small made-up
documents with NULLs, repeats, empty and long texts and clashing columns."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import exact_dedup, language, mixing, packing, pii, simhash, substring, token_store, toxicity, vectors
from strata.llm.common import word_count
from strata.llm.components import connected_components

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te") for b in ("na", "pe", "so", "vi", "", "dra")]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def rows():
    passage = prose(99, 12)
    texts = [prose(i, 20 + 7 * i) for i in range(12)]
    texts += [texts[3], texts[3].replace(" ", " \n", 5), texts[4] + " " + passage, passage + " " + prose(50, 30)]
    texts += [None, "", " \t ", "ka", "ka", prose(60, 5_000), "x" * 50_000, None]
    return [(i, t, (None, "b", "a")[i % 3]) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """Documents with further columns named like those the operators use."""
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return frame.withColumns({"keep_id": F.lit(0), "body": F.lit("b"), "mix": F.lit(1), "fingerprint": F.lit("f"), "unit": F.lit(2), "_s": F.lit(3), "_b": F.lit(4), "code": F.lit(5), "row": F.lit(6)})


def test_word_counts(docs, rows):
    found = dict(docs.select("doc_id", word_count("text")).collect())
    assert found == {i: len((t or "").split()) for i, t, _ in rows}


@pytest.mark.parametrize("content_hash", [exact_dedup.md5_bytes, lambda t: F.length(t) % 2])
def test_exact_copies_are_grouped_even_if_hashes_collide(docs, rows, content_hash):
    groups: dict[str, list[int]] = {}
    for i, t, _ in rows:
        groups.setdefault(exact_dedup_key(t), []).append(i)
    want = {(i, min(g), len(g), i == min(g)) for g in groups.values() for i in g}
    found = exact_dedup.exact_duplicates(docs, content_hash=content_hash)
    assert {tuple(r)[:4] for r in found.collect()} == want
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {k for _, k, *_ in want}


def test_one_row_of_each_text_stays_whatever_the_ids(spark):
    # Made-up loads: one appended twice, copies without an id, and an id shared by two texts.
    a, b, c, d = (prose(i, 60) for i in range(200, 204))
    rows = [(1, a), (1, a), (None, b), (None, b), (2, c), (3, c), (3, d), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = sorted([(a, 1), (b, None), (c, 2), (d, 3)])
    for drop in (exact_dedup.drop_exact_duplicates, simhash.drop_near_duplicates):
        assert sorted((r.text, r.doc_id) for r in drop(docs).collect()) == want


def exact_dedup_key(text: str | None) -> str:
    return " ".join(f"|{text or ''}|".split())


def test_mix_comes_near_its_targets_and_repeats_agree(docs, rows):
    plan = mixing.mixture(docs, shard_words=500).select("doc_id", "source", "mix_.*").collect()
    assert len(plan) == len(rows)
    taken, target, passed_over = Counter(), {}, {}
    fewest = {s: min(len(r.shards) for r in plan if r.source == s and r["size"]) for s in (None, "a", "b")}
    for r in plan:
        assert len(r.shards) <= 3
        taken[r.source] += r["size"] * len(r.shards)
        target[r.source] = r.target
        if r["size"] and len(r.shards) == fewest[r.source]:
            passed_over[r.source] = min(r["size"], passed_over.get(r.source, r["size"]))
    # No document that was passed over would still fit.
    assert all(0 <= t - taken[s] + 0.5 <= passed_over[s] + 0.5 for s, t in target.items())
    assert sum(target.values()) == pytest.approx(sum(len((t or "").split()) for _, t, _ in rows))
    mixed = mixing.mix_sources(docs, shard_words=500)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: len(r.shards) for r in plan if r.shards})


def test_mix_fills_the_room_a_very_long_document_leaves(spark):
    sizes = [(i, 150_000 if i == 7 else 20, "a") for i in range(4_000)] + [(9_000 + i, 1_000, "b") for i in range(60)]
    docs = spark.createDataFrame(sizes, "doc_id long, n int, source string").select("doc_id", F.repeat(F.lit("ka "), F.col("n")).alias("text"), "source")
    for seed in range(3):
        plan = mixing.mixture(docs, weights=(1, 1), seed=seed).select("source", "mix.*").where("source = 'a'").collect()
        fewest = min(len(r.shards) for r in plan)
        left = plan[0].target - sum(r["size"] * len(r.shards) for r in plan)
        assert -0.5 <= left < min(r["size"] for r in plan if len(r.shards) == fewest)


def test_targets_stop_at_three_times_a_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 40), (None, 0)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes, (5, 2, 1), 3).collect()}
    assert found == {"a": 30, "b": pytest.approx(900), "c": 120, None: 0}


def test_near_copies_match_a_comparison_of_all_pairs(docs, rows):
    marks = {i: simhash.fingerprint(t or "", 4) & (2**64 - 1) for i, t, _ in rows}
    group = {i: i for i in marks}
    for _ in marks:
        for i in marks:
            group[i] = min(group[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= 4)
    found = simhash.simhash_duplicates(docs)
    assert {r.doc_id: r.component_id for r in found.collect()} == group
    assert {r.doc_id for r in simhash.drop_near_duplicates(docs).collect()} == set(group.values())


def test_leaving_out_a_few_near_copies_shuffles_no_text(spark):
    texts = [" ".join(random.Random(i).choices(WORDS, k=20)) for i in range(20_000)]
    docs = spark.createDataFrame([*enumerate(texts + texts[:5])], "doc_id long, text string")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "16k")
    try:
        left = simhash.drop_near_duplicates(docs)
        plan = left._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning" not in plan
        assert sorted(r.doc_id for r in left.select("doc_id").collect()) == list(range(20_000))
    finally:
        spark.conf.set(limit, before)


@pytest.mark.parametrize("shared_bits", [1, 13])
def test_linked_fingerprints_form_the_components_of_all_close_pairs(shared_bits):
    rng = np.random.default_rng(3)
    codes = rng.integers(0, 2**64, 300, dtype=np.uint64)
    near = codes[:100] ^ (np.uint64(1) << rng.integers(0, 64, 100).astype(np.uint64)) ^ np.uint64(5)
    dense = np.arange(200, dtype=np.uint64) * np.uint64(0x0101)
    codes = np.unique(np.concatenate((codes, near, dense)))
    close = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 4
    top = codes >> np.uint64(64 - shared_bits)
    want = simhash._merge(np.arange(len(codes)), *np.nonzero(close & (top[:, None] == top[None, :])))
    found = simhash.link_within(codes, shared_bits, 4)
    assert len(set(zip(found.tolist(), want.tolist()))) == len(set(found.tolist())) == len(set(want.tolist()))


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (5, 4)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(21)}, **{100 + i: 100 for i in range(30)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("unit_docs", [3, 2_000])
@pytest.mark.parametrize("run_hashes", [substring.path_hashes, lambda single, n: substring.path_hashes(single, n) >> np.uint64(61) << np.uint64(61)])
def test_repeated_passages_are_removed_even_if_hashes_collide(docs, rows, monkeypatch, unit_docs, run_hashes):
    monkeypatch.setattr(substring, "UNIT_DOCS", unit_docs)
    split = {i: (t or "").split() for i, t, _ in rows}
    runs = Counter(tuple(w[k : k + 8]) for w in split.values() for k in range(len(w) - 7))
    want = {}
    for i, words in split.items():
        gone = {k + n for k in range(len(words) - 7) if runs[tuple(words[k : k + 8])] > 1 for n in range(8)}
        want[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    found = substring.remove_repeats(docs, window=8, run_hashes=run_hashes)
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == want


@pytest.fixture(scope="module")
def encoded(rows):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return {i: whole.encode(t or "", add_special_tokens=False).ids for i, t, _ in rows}


def test_stored_tokens_read_back_as_encoded(spark, docs, encoded, tmp_path):
    token_store.write_tokens(docs, str(tmp_path / "store"), end_id=0)
    start = 0
    found = {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in token_store.read_tokens(spark, str(tmp_path / "store")).collect()}
    for i in sorted(encoded):
        assert found[i] == (start, [*encoded[i], 0])
        start += len(encoded[i]) + 1
    one = token_store.read_tokens(spark, str(tmp_path / "store"), doc_id=5).collect()
    assert [(r.doc_id, r.start) for r in one] == [(5, found[5][0])]


def test_packed_pieces_cover_every_document_once(docs, encoded):
    pieces, sequences = {}, {}
    for r in packing.pack_documents(docs, window=256, end_id=1).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0 and r.doc_tokens == len(encoded[r.doc_id]) + 1
        pieces.setdefault(r.doc_id, {})[r.start] = ids
        sequences.setdefault(r.sequence_id, {})[r.offset] = r.length
    assert {i: sum((p[s] for s in sorted(p)), []) for i, p in pieces.items()} == {i: [*x, 1] for i, x in encoded.items()}
    lengths = []
    for s in sequences.values():
        assert [sum(s[o] for o in s if o < at) for at in sorted(s)] == sorted(s)
        lengths.append(sum(s.values()))
    assert max(lengths) <= 256
    assert sum(256 - n for n in lengths if n & (n - 1)) < 0.05 * sum(lengths)


def test_a_full_sequence_may_follow_every_end():
    assert packing.choose_cuts(np.array([49, 85, 161]), np.array([], dtype=int), 64) == [49, 113, 145, 161]


def test_languages_are_told_apart_on_texts_not_learned_from(spark):
    alphabets = {"aa": "bcd aeo", "bb": "klm aeo", "cc": "rst iuy"}
    draw = random.Random(1)
    texts = [(i, "".join(draw.choices(a, k=200)), lang) for i, (lang, a) in enumerate(list(alphabets.items()) * 40)]
    docs = spark.createDataFrame([*texts, (900, None, "aa"), (901, "12 !", None)], "doc_id long, text string, lang string")
    model = language.learn_languages(docs.where("doc_id % 4 <> 2"))
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(docs, model).collect()}
    assert found[900] == found[901] == ("und", 0.0)
    assert all(found[i][0] == lang and 0 < found[i][1] <= 1 for i, _, lang in texts)
    assert {r.doc_id for r in language.keep_identified(docs, model).collect()} == {i for i, *_ in texts}
    assert language.learn_languages(docs.limit(0)).predict("ka") == ("und", 0.0)
    # A made-up text in none of the alphabets, and a table without any label.
    assert language.keep_identified(docs.limit(1).withColumn("text", F.lit("жзж ъыъ жъз")), model).count() == 0
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in language.keep_identified(docs, language.learn_languages(unlabelled)).collect()} == {i for i, *_ in texts}


def test_toxic_clauses_are_learned_and_context_lowers_them(spark):
    # Made-up insults: a word that always hurts, and a stem with changing ends.
    texts = [(i, f"{prose(i, 40)}. {'you grobnik, the ' + 'zurlak' + WORDS[i % 9] if i % 3 == 0 else prose(i + 500, 4)}.") for i in range(120)]
    docs = spark.createDataFrame([*texts, (500, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in texts] + [(500, None)], "doc_id long, toxic int")
    grammar = toxicity.learn_toxicity(docs.where("doc_id < 90"), labels.where("doc_id < 90"))
    scores = dict(toxicity.score_toxicity(docs, grammar).collect())
    assert all((scores[i] >= 0.7) == (i % 3 == 0) for i, _ in texts) and scores[500] < 0.7
    assert grammar.raw("you grobnik") > grammar.raw("grobnik") > grammar.raw("not grobnik") > 0
    assert grammar.raw("grobnik") > grammar.raw("he wrote: he said grobnik") / toxicity.TARGET_GAIN


def test_personal_data_keeps_exact_spans_and_adds_what_they_miss(spark):
    # Invented addresses and numbers.
    texts = [
        "write to a.b@mail.example.com or +1 (212) 555-0100", "4111 1111 1111 1111 from 10.0.0.1", "4111111111111111 4111111111111111",
        "version 2.0, order 1234567890123456, 999.1.1.1", None, "", "1" * 3_000 + "@" * 3_000,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in pii.find_personal_data(docs, pii.learn_segments(docs)).collect()}
    text = {i: [(s.kind, (texts[i] or "")[s.start : s.end]) for s in found[i].base] for i in found}
    assert text[0] == [("email", "a.b@mail.example.com"), ("phone", "+1 (212) 555-0100")]
    assert text[1] == [("card", "4111 1111 1111 1111"), ("ip", "10.0.0.1")]
    assert not any(text[i] for i in range(2, 7)) and not any(found[i].spans for i in range(3, 6))
    assert all(set(r.base) <= set(r.spans) for r in found.values())


def test_nearest_vectors_are_found_among_copies_and_odd_rows(spark):
    rng = np.random.default_rng(2)
    table = rng.normal(size=(3_000, 16)).astype(np.float32)
    table[100:200] = table[0]
    rows = [(i, v.tolist()) for i, v in enumerate(table)]
    odd = [(9_000, None), (9_001, [0.0] * 16), (9_002, [float("nan")] * 16), (9_003, [None] * 16), (None, [1.0] * 16), (9_050, [1.0, 2.0])]
    found = vectors.nearest_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0)
    near = {}
    for r in found.collect():
        near.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    units = table.astype(float) / np.linalg.norm(table.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3_000, 50):
        score = (units @ units[q]).round(12)
        score[q] = -2
        hits += len(set(np.lexsort((np.arange(3_000), -score))[:5]) & set(near[q].values()))
    assert hits >= 0.95 * 5 * 60 and [near[0][k] for k in range(1, 6)] == [100, 101, 102, 103, 104]
    assert set(near) == set(range(0, 3_000, 50))


def test_empty_tables_give_empty_results(docs, tmp_path):
    none = docs.limit(0)
    found = [
        exact_dedup.exact_duplicates(none), simhash.simhash_duplicates(none), substring.remove_repeats(none), mixing.mix_sources(none),
        packing.pack_documents(none), pii.find_personal_data(none, pii.learn_segments(none)), language.identify_languages(none, language.fit([])),
        vectors.nearest_vectors(none.select("doc_id", F.array(F.lit(1.0)).alias("v")), F.lit(True), id_col="doc_id", vector_col="v"),
    ]
    token_store.write_tokens(none, str(tmp_path / "none"))
    found.append(token_store.read_tokens(none.sparkSession, str(tmp_path / "none")))
    assert [f.count() for f in found] == [0] * len(found)
