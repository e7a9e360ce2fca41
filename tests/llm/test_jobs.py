"""The corpus jobs and the whole pipeline over a small made-up corpus, against plain Python where the result is defined."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from sessionlog.llm import jobs

#: Texts made up for the test, credentials included.
ODD = [
    None, "", " ", "½ ² ①", "All rights\tReserved, all rights reserved", "cc-by CC BY", "GNU General  Public license",
    'Password = "hunter2hunter2" token: abcdefgh api-key=12345678 apikey:12345678', "AKIA" + "Q7" * 8 + " AKIA1", "0123456789abcdef" * 3 + "g",
    "é🙂 secret='aaaaaaaaaaaa' " + "deadbeef" * 4,
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up prose in two alphabets of syllables, some of it toxic, with copies, near copies and a benchmark passage."""
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    draw, folder = random.Random(5), tmp_path_factory.mktemp("corpus")
    words = {lang: ["".join(draw.choices(letters, k=draw.randint(3, 8))) for _ in range(400)] for lang, letters in (("aa", "abcdefg"), ("bb", "klmnopé"))}
    rows, labels = [], []
    for i in range(240):
        lang = ("aa", "bb")[i % 2]
        text = draw.choices(words[lang], k=80)
        if i % 4 == 0:
            text[10:10] = ["zorgling", "grumpf"] * 3
        rows.append((i, " ".join(text), lang, "web"))
        labels.append((i, 1, int(i % 4 == 0)))
    base = rows[1][1]
    item = " ".join(draw.choices(words["aa"], k=30))
    rows += [(300, base, "bb", "web"), (301, base.rsplit(" ", 1)[0] + " other", "bb", "web"), (302, f"{rows[3][1]} {item}", "bb", "web")]
    rows += [(400 + i, text, None, None) for i, text in enumerate(ODD)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder), {i: text or "" for i, text, *_ in rows}


def fold(doc_id: int, parts: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % parts


def test_scores_of_held_out_documents(spark, corpus):
    folder, texts = corpus
    toxic = jobs.toxicity_scores(spark, folder).collect()
    assert len(toxic) == len(texts) and all(r.held_out == (fold(r.doc_id, 3) == 1) for r in toxic)
    assert all(r.predicted == (r.doc_id % 4 == 0) for r in toxic if r.held_out and r.doc_id < 240)
    langs = {r.doc_id: r for r in jobs.document_languages(spark, folder).collect()}
    assert all(r.lang_pred == ("aa", "bb")[r.doc_id % 2] for r in langs.values() if r.held_out and r.doc_id < 240)
    assert [langs[400 + i].lang_pred for i in range(4)] == ["und"] * 4


def test_token_counts_and_packing(spark, corpus):
    folder, texts = corpus
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    sizes = {i: len(tokenizer.encode(t, add_special_tokens=False).ids) for i, t in texts.items()}
    got = jobs.token_counts(spark, folder).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in got} == {i: (len(t.encode()), sizes[i], sizes[i] > 512) for i, t in texts.items()}
    packed = jobs.packed_sequences(spark, folder).collect()
    assert {r.doc_id: r.piece_tokens for r in packed} == {i: n + 1 for i, n in sizes.items()}


def plain_secrets(text: str) -> list[tuple[int, str, int]]:
    kinds = {"assign": r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+"}
    long_enough = {"assign": lambda m: len(m[2]) >= 8, "access": lambda m: len(m[0]) >= 16, "hex": lambda m: len(m[0]) >= 32}
    return sorted((m.start(), place, f"{kind}:{m.start()}:{m.end()}") for place, (kind, pattern) in enumerate(kinds.items()) for m in re.finditer(pattern, text, re.ASCII) if long_enough[kind](m))


def test_secrets_equal_plain_search(spark, corpus):
    folder, texts = corpus
    for r in jobs.secrets(spark, folder).collect():
        want = [written for *_, written in plain_secrets(texts[r.doc_id])]
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(w.startswith(kind) for w in want) for kind in ("assign", "access", "hex")]
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest() and set(want) <= {*r.spans.split(","), ""}


def test_licence_phrases_equal_plain_search(spark, corpus):
    folder, texts = corpus
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    for r in jobs.licences(spark, folder).collect():
        lowered = "".join(c.lower() if c.isascii() else c for c in texts[r.doc_id])
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(at, label) for phrase, label in phrases.items() for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places})) and {*r.base_labels.split(",")} - {""} <= {*r.labels.split(",")}


def test_pipeline_keeps_clean_documents(spark, corpus):
    folder, texts = corpus
    kept = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    dropped = {i for i in texts if i < 240 and i % 4 == 0} | {300, 301, 302}
    assert {i for i in texts if i < 400} - dropped == {i for i in kept if i < 400}
    # Of the texts without any words one stays, and all that have some.
    assert {i for i in kept if i >= 400} >= {400 + i for i in range(3, len(ODD))}
