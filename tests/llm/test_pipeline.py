"""The corpus pipeline end to end on a small made-up table, and the encoder it
packs with against the tokenizers library on odd texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm import tokens


def test_words_have_the_ids_of_the_whole_text():
    from tokenizers import Tokenizer

    spec, rng = tokens.tokenizer_spec(), random.Random(3)
    bits = ["a", "b", "'s", "'", "é", "1", "²", " ", " ", "  ", "\n", "\n\n", ".", ",", "!?", "<|endoftext|>", "\t", "日本", "🙂", "x", " the", "\xa0", "'ll", "\r\n"]
    texts = ["".join(rng.choices(bits, k=rng.randrange(25))) for _ in range(5_000)]
    want = [e.ids for e in Tokenizer.from_str(spec).encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in tokens.TokenEncoder(spec)(texts)] == want


def test_rare_words_do_not_push_out_those_that_came_again(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_ONCE_CHARS", 500, raising=False)
    monkeypatch.setattr(tokens, "REMEMBERED_CHARS", 500)
    encode = tokens.TokenEncoder(tokens.tokenizer_spec())
    texts = ["a river"] * 2 + [f"a river x{i}y" for i in range(300)]
    ids = [next(iter(encode([t]))).tolist() for t in texts]
    assert "river" in encode._known and len(encode._known) < 10
    assert ids == [encode._ids([t])[0].tolist() for t in texts]


def test_a_word_is_encoded_once_whatever_marks_close_it():
    encode = tokens.TokenEncoder(tokens.tokenizer_spec())
    texts = ["a river, a river. (river)", "river!? 7th; 7th river's river's. \u00e9t\u00e9: \u00e9t\u00e9 \u2026. -- ..", "river\u2026 river\u2026."]
    ids = [found.tolist() for found in encode(texts)]
    assert ids == [encode._ids([t])[0].tolist() for t in texts]
    held = {*encode._known, *encode._once}
    assert {"river", "7th", "river's", "\u00e9t\u00e9", "river\u2026."} <= held
    assert not held & {"river,", "river.", "river!?", "7th;", "river's.", "\u00e9t\u00e9:"}


@pytest.mark.parametrize("filled", [True, False])
def test_every_text_that_stays_is_packed_once(spark, tmp_path, filled):
    rng = random.Random(1)
    lexicon = {"en": ["the", "of", "and", "house", "with", "water"], "de": ["der", "und", "nicht", "haus", "mit", "wasser"]}
    texts = [(lang, " ".join(rng.choices(words, k=60)) + f" {lang}{i}") for lang, words in lexicon.items() for i in range(40)]
    rows = [(i, t, lang, "web" if i % 3 else None) for i, (lang, t) in enumerate(texts)]
    rows += [(100, texts[0][1], "en", "web"), (101, texts[0][1], None, "web"), (102, None, None, None), (103, "", "en", "web"), (104, "42 + 1", "de", "web")]
    docs = spark.createDataFrame(rows if filled else [], "doc_id long, text string, lang string, source string")
    docs.withColumn("n_chars", F.length("text")).write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} <= set(range(80))  # copies and texts without letters are gone
    assert len({r.doc_id for r in pieces}) >= 60 * filled
    places = [(r.sequence_id, r.offset) for r in pieces]
    assert len(set(places)) == len(places) and all(0 < r.length <= 2048 for r in pieces)
