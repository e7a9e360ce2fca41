"""Models by held-out accuracy, tiling and packing by their promises, and the pipeline's decisions, on made-up rows."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from sessionlog.llm import jobs, language, toxicity
from sessionlog.llm.decontamination import benchmark_coverage, tiled
from sessionlog.llm.language import fit_language, forward_backward
from sessionlog.llm.packing import SIZES, pack, pack_documents
from sessionlog.llm.shingles import word_hashes
from sessionlog.llm.toxicity import fit_toxicity
from sessionlog.plans.storage import write_table


def made_up_words(letters: str, seed: int, size: int = 300) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(size)]


def test_toxicity_finds_misspellings():
    draw, words = random.Random(2), made_up_words("abcdefgh", 1)
    texts = [" ".join(draw.choices(words, k=80) + (["zorgling"] * 3 if i % 4 == 0 else [])) for i in range(400)]
    model = fit_toxicity(texts, np.array([i % 4 == 0 for i in range(400)]))
    clean, toxic, misspelt = model.score([" ".join(draw.choices(words, k=80) + extra) for extra in ([], ["zorgling"] * 3, ["zorgllings"] * 3)])
    assert clean < 0.3 and toxic > 0.7 and misspelt > 0.5
    assert ((model.score([None, "", "123"]) >= 0) & (model.score([None, "", "123"]) <= 1)).all()


def test_forward_backward_equals_all_paths():
    random_ = np.random.default_rng(0)
    scores, moves = random_.normal(size=(1, 4, 2)), random_.normal(size=(2, 2))
    chance, total = np.zeros((4, 2)), 0.0
    for path in np.ndindex(2, 2, 2, 2):
        weight = np.exp(sum(scores[0, t, k] for t, k in enumerate(path)) + sum(moves[a, b] for a, b in zip(path[:-1], path[1:], strict=True)))
        total += weight
        for t, k in enumerate(path):
            chance[t, k] += weight
    got, changes = forward_backward(scores, moves, np.ones((1, 4), dtype=bool))
    assert np.allclose(got[0], chance / total) and np.isclose(changes.sum(), 3)


def test_language_of_unseen_texts():
    draw = random.Random(3)
    words = {"aa": made_up_words("abcde", 1), "bb": made_up_words("cdefg", 2)}
    rows = [(" ".join(draw.choices(words[lang], k=50)), lang) for lang in ("aa", "bb") for _ in range(40)]
    model = fit_language([t for t, _ in rows], [lang for _, lang in rows])
    tests = [" ".join(draw.choices(words[lang], k=50)) for lang in ("aa", "bb")]
    names, shares = model.predict([*tests, None, "12 %", tests[0] + " " + tests[1][:40]])
    assert names == ["aa", "bb", "und", "und", "aa"] and (shares[:2] > 0.9).all() and shares[2] == 0
    assert model.predict(["½ ² ①"])[0] == ["und"]


def test_copies_do_not_crowd_out_training_texts(spark, monkeypatch):
    samples = []
    monkeypatch.setattr(toxicity, "fit_toxicity", lambda texts, toxic: samples.append(sorted(texts)))
    monkeypatch.setattr(language, "fit_language", lambda texts, langs: samples.append(sorted(texts)))
    texts = [f"text {i}" for i in range(10)]
    rows = spark.createDataFrame([(20 * i + k, text, "aa") for i, text in enumerate(texts) for k in range(20)], "doc_id long, text string, lang string")
    toxicity.train_toxicity(rows, rows.selectExpr("doc_id", "0 AS toxic"), max_rows=10)
    language.train_language(rows, rows_each=10)
    assert samples == [texts, texts]


def test_tiles_cover_moved_passages(spark):
    item = "a b c d e f g h i j k l".split()
    hashes = lambda words: word_hashes([" ".join(words)])[0]
    assert tiled(hashes(item), hashes(item[6:] + ["x"] + item[:6]), 5) == 12
    assert tiled(hashes(item), hashes(item[:5] + ["x"] + item[:5]), 5) == 5
    docs = [(1, " ".join(["q", *item[6:], "x", *item[:6]]), "", 1), (2, "a b c d", "", 1), (None, None, None, None), (4, "", "", 1), (4, "", "", 1), (5, "z hi there z", "", 1)]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "hi there"), (10, "")], "item_id long, text string")
    docs = spark.createDataFrame(docs, "doc_id long, text string, item_id string, coverage long")
    for block_items in (100, 1):
        got = benchmark_coverage(docs, benchmark, block_items=block_items).drop("text_key").collect()
        assert sorted(map(str, got)) == sorted(f"Row(doc_id={i}, item_id={j}, coverage={c})" for i, j, c in [(1, 7, 1.0), (2, None, 0.0), (None, None, 0.0), (4, None, 0.0), (4, None, 0.0), (5, 9, 1.0)])
    assert benchmark_coverage(docs, benchmark.limit(0)).count() == 6


def test_rare_short_items_count_when_they_stand_whole(spark):
    common = [(i, "we all know what you mean by that") for i in range(200)]
    texts = [(900, "so: which zorp feeds blonks ? he said"), (901, "which zorp eats blonks"), (902, None)]
    docs = spark.createDataFrame(common + texts, "doc_id long, text string")
    items = spark.createDataFrame([(1, "which zorp feeds blonks ?"), (2, "you all know what"), (3, "you mean by that")], "item_id long, text string")
    found = {r.doc_id: (r.item_id, r.coverage) for r in benchmark_coverage(docs, items, least_length=15).collect()}
    assert found[900] == (1, 1.0) and found[901] == (None, 0.0) and found[5] == (3, 4 / 15)


def test_items_covered_alike_go_by_id(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(1, f"{text} x {text[::-1]}")], "doc_id long, text string")
    items = spark.createDataFrame([(9, text), (4, text[::-1]), (6, text), (None, text)], "item_id long, text string")
    for block_items in (100, 1):
        assert [r.item_id for r in benchmark_coverage(docs, items, block_items=block_items).collect()] == [4]


def test_packing_keeps_every_token(spark):
    lengths = np.random.default_rng(1).integers(1, 3000, 2000)
    bins, places, sizes = pack(lengths)
    for bin_ in range(len(sizes)):
        own = np.flatnonzero(bins == bin_)
        own = own[np.argsort(places[own])]
        assert (places[own] == np.cumsum(lengths[own]) - lengths[own]).all()
        assert lengths[own].sum() <= sizes[bin_] and sizes[bin_] == min(s for s in SIZES if s >= lengths[own].sum())
    assert lengths.sum() / sizes.sum() > 0.97
    rows = [(1, 20_000), (2, None), (3, 0), (4, 5), (4, 5), (None, 7)]
    got = pack_documents(spark.createDataFrame(rows, "doc_id long, n_tokens long")).collect()
    assert sum(r.piece_tokens for r in got) == 20_017 and len(got) == 8
    assert all((r.sequence_id is None) == (r.piece_tokens == 0) for r in got)


def test_pipeline_filters(spark, tmp_path):
    words = made_up_words("abcdefgh", 5)
    draw = random.Random(6)
    text = [draw.choices(words, k=60) for _ in range(4)]
    near = [*text[0][:-1], "other"]
    rows = [(1, text[0]), (2, text[0]), (3, near), (4, text[1]), (5, text[2] + text[3][:20]), (None, text[2])]
    docs = write_table(spark.createDataFrame([(i, " ".join(t), "x", "y") for i, t in rows] + [(9, None, None, None)], "doc_id long, text string, file string, kept string"), "pipeline-texts")
    spark.createDataFrame([(1, " ".join(text[3][:20]))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    ids = lambda df: sorted(str(r.doc_id) for r in df.collect())
    assert ids(corpus_pipeline.without_copies(spark, docs, str(tmp_path))) == ["1", "3", "4", "5", "9", "None"]
    assert ids(corpus_pipeline.without_near_copies(spark, docs, str(tmp_path))) == ["1", "4", "5", "9", "None"]
    kept = corpus_pipeline.without_benchmark(spark, docs, str(tmp_path))
    assert ids(kept) == ["1", "2", "3", "4", "9", "None"] and kept.columns == docs.columns


def test_short_benchmark_items_need_more_evidence(spark, tmp_path):
    items = ["hi there", "one two three four five six seven eight nine ten", " ".join(f"w{i}" for i in range(15))]
    texts = ["well hi there you", "say one two three four five again", f"so {items[1]} then", f"hi there {items[2][:25]}", f"hi there {items[2][:20]}"]
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    leaks = jobs.benchmark_leaks(spark, str(tmp_path)).where("contaminated").collect()
    assert sorted((r.doc_id, r.item_id) for r in leaks) == [(2, 1), (3, 2)]
    kept = corpus_pipeline.without_benchmark(spark, spark.read.parquet(str(tmp_path / "documents.parquet")), str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 4]
