"""Text operators against brute force, on rows made up here, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sessionlog.llm.jaccard_join import frequent_shingles, similar_groups
from sessionlog.llm.licence_scan import find_licences
from sessionlog.llm.secret_scan import Rule, find_secrets, trigram_query
from sessionlog.llm.shingles import shingle_hashes
from sessionlog.llm.stream_dedup import deduplicate
from sessionlog.llm.token_files import BLOCK, decode_ids, encode_ids, read_token_files, write_token_files
from sessionlog.llm.tokens import PreTokenCache, frequent_pre_tokens, read_tokenizer, token_count, words_encoder
from sessionlog.plans.storage import write_table

SCHEMA = "doc_id long, text string, kept string, n long"


def made_up_texts() -> list[tuple]:
    """Made-up documents: near copies of a few texts, exact copies, nulls, empty texts, a very long text, repeated rows."""
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 6))) for _ in range(400)]
    bases = [draw.choices(words, k=60) for _ in range(6)]
    texts = [None, "", "  \t", "one", "One ", "two words", "<|endoftext|> a  b\n\n c", " ".join(draw.choices(words, k=20_000))]
    for i in range(90):
        text = list(bases[i % 6])
        for _ in range(draw.randint(0, 4)):
            text[draw.randrange(60)] = draw.choice(words)
        texts.append(" ".join(text))
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)]
    return [*rows, rows[10], rows[0], (500, texts[9], None, None), (501, texts[9].replace(" ", "\n "), None, None), (None, "nameless", None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return write_table(spark.createDataFrame(made_up_texts(), SCHEMA).repartition(3), "texts")


@pytest.fixture(scope="module")
def tokenizer_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def key(row: tuple) -> tuple:
    return tuple(str(value) for value in row)


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80), (2, 60)])
def test_similar_groups_equal_all_pairs(docs, width, percent):
    rows = [(r.doc_id, (r.text or "").lower().split()) for r in docs.collect()]
    sets = [{tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set() for _, w in rows]
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            group = [group[a] if g == group[b] else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    want = sorted(key((rows[i][0], len(sets[i]), least[group[i]])) for i in range(len(rows)))
    got = similar_groups(docs, width, percent).collect()
    assert sorted(key((r.doc_id, r.n_shingles, r.component_id)) for r in got) == want


def test_frequent_shingles_are_counted_over_all_tasks(spark):
    texts = [f"own{i} word{i} common passage" for i in range(160)] + [f"second pair{i}" for i in range(90)] + ["other pair"] * 120
    docs = spark.createDataFrame([(text,) for text in texts], "text string").repartition(125)
    want = [shingle_hashes([text], 2)[0][0] for text in ("other pair", "common passage")]
    assert frequent_shingles(docs, 2).tolist() == want


def test_similar_groups_of_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert similar_groups(empty).count() == 0


def test_deduplicate_equals_grouping_and_remembers(docs, spark, tmp_path):
    def expected(rows):
        groups = {}
        for r in rows:
            groups.setdefault(re.sub("[\x20\x09-\x0d]+", " ", r.text or ""), []).append(r.doc_id)
        return groups, sorted(key((i, min((x for x in ids if x is not None), default=None), len(ids), hashlib.sha256(t.encode()).hexdigest())) for t, ids in groups.items() for i in ids)

    store = str(tmp_path / "store")
    rows = docs.collect()
    got = deduplicate(docs, store).collect()
    groups, want = expected(rows)
    assert sorted(key((r.doc_id, r.keep_id, r.group_size, r.text_sha256)) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)
    later = write_table(spark.createDataFrame([(-1, "one", None, None), (900, "new", None, None)], SCHEMA), "later-texts")
    got = deduplicate(later, store).collect()
    groups, want = expected(rows + later.collect())
    assert sorted(key((r.doc_id, r.keep_id, r.group_size, r.text_sha256)) for r in got) == want


def test_a_load_counts_once(docs, tmp_path):
    store = str(tmp_path / "store")
    first, again = (sorted(map(key, deduplicate(docs, store, load="monday").collect())) for _ in range(2))
    assert first == again and len(first) == docs.count()


def test_token_counts_and_files_equal_the_tokenizer(docs, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    ids = {r.text: tokenizer.encode(r.text or "", add_special_tokens=False).ids for r in docs.collect()}
    from pyspark.sql import functions as F

    for frequent in ([], frequent_pre_tokens(docs, most=50)):
        got = docs.select("text", token_count(docs, F.col("text"), tokenizer_path, frequent).alias("n")).collect()
        assert all(r.n == len(ids[r.text]) for r in got)
    rows = sorted(((r.doc_id is not None, r.doc_id or 0, r.text is not None, r.text or "", r.doc_id, r.text) for r in docs.collect()))
    start, want = 0, []
    for *_, doc_id, text in rows:
        own = np.array([*ids[text], 0], dtype="<u4")
        want.append((doc_id, start, len(own), zlib.crc32(own.tobytes())))
        start += len(own)
    got = read_token_files(write_token_files(docs, tokenizer_path, row_ids=3000)).collect()
    assert sorted(map(key, got)) == sorted(map(key, want))


@pytest.mark.parametrize("high", [2, 60, 50_257, 2**33, 2**63])
@pytest.mark.parametrize("size", [0, 1, BLOCK - 1, BLOCK, BLOCK + 1, 3000])
def test_codes_round_trip(high, size):
    ids = np.random.default_rng(size).integers(0, high, size, dtype=np.uint64)
    words, offsets = encode_ids(ids)
    assert (decode_ids(words, offsets, size) == ids).all()
    if size > BLOCK:
        assert (decode_ids(words[offsets[1] :], offsets[1:] - offsets[1], size - BLOCK) == ids[BLOCK:]).all()


def test_trigram_queries():
    assert trigram_query("[0-9a-f]+") is None
    assert trigram_query("AKIA[A-Z0-9]+") == [frozenset({"aki", "kia"})]
    assert trigram_query("x(abc|def)?y+abcd") == [frozenset({"abc", "bcd"})]


def test_secrets_in_made_up_texts(spark):
    hexes = "0123456789abcdef" * 2
    # All of these credentials are made up for the test.
    texts = [None, "", "é🙂 Password: 'hunter2hunter2'", "secret: token: abcdefghij", f"{hexes} and {hexes[:-1]} AKIA{'Q' * 12} AKIAQQ", 'API_KEY="short"', f"token={hexes}", "ghp_" + "a1B2" * 9]
    got = {r.doc_id: [tuple(s) for s in r.found] for r in find_secrets(spark.createDataFrame([(i, t, "", 1) for i, t in enumerate(texts)], SCHEMA)).collect()}
    assert got == {0: [], 1: [], 2: [("assign", 3, 28)], 3: [], 4: [("hex", 0, 32), ("access", 69, 85)], 5: [], 6: [("assign", 0, 38), ("hex", 6, 38)], 7: [("github", 0, 40)]}


def test_least_length_counts_the_whole_match(spark):
    # The key is made up for the test.
    docs = spark.createDataFrame([(1, "a k=123456"), (2, "k=12345")], "doc_id long, text string")
    got = {r.doc_id: [tuple(s) for s in r.found] for r in find_secrets(docs, (Rule("key", "k=[0-9]+", 8),)).collect()}
    assert got == {1: [("key", 2, 10)], 2: []}


def test_licences_in_made_up_texts(spark):
    texts = [None, "no licence", "x ALL rights\nreserved, all rights reserved", "Code (c) me. Licensed under the Apache License, Version 2.0.", "the apache under version", "CC-BY", "cc é by"]
    rows = {r.doc_id: r for r in find_licences(spark.createDataFrame([(i, t, "", 1) for i, t in enumerate(texts)], SCHEMA)).collect()}
    assert [rows[i].n_words for i in range(7)] == [0, 2, 7, 11, 4, 2, 3]
    assert [rows[i].labels for i in range(7)] == ["", "", "reserved", "apache-2.0", "", "cc-by", ""]
    assert (rows[2].n_base, rows[2].first_word, rows[2].last_word) == (2, 1, 4)
    assert rows[1].first_word is None


def test_notices_of_common_licences(spark):
    notices = {
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.": "isc",
        "Published under CC0 1.0 Universal, a public domain dedication.": "cc0-1.0",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "Text under Creative Commons Attribution 4.0 International": "cc-by",
        "Text under Creative Commons Attribution-ShareAlike 3.0": "cc-by-sa",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License": "gpl,lgpl-2.1",
        "Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.": "zlib",
        "A creative attribution of the commons, free of any fee": "",
    }
    docs = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in find_licences(docs).collect()} == dict(enumerate(notices.values()))


def test_new_words_are_encoded_together(tokenizer_path):
    tokenizer, alone = Tokenizer.from_file(tokenizer_path), []
    ids = lambda piece: tokenizer.encode(piece, add_special_tokens=False).ids
    known = PreTokenCache(lambda piece: alone.append(piece) or ids(piece), encode_words=words_encoder(tokenizer), split=lambda row, begin: [part.tolist() for part in np.split(row, begin[1:])])
    plain = ["a", "unheardofword", "Thé,", "élève.'", "end.\nNext;", "end\nÀ"]
    odd = ["<|endoftext|>", "it's", "two\n\nlines", "1st", "×"]
    for _ in range(2):
        assert known.values_of(pa.array(odd + plain)) == [ids(" " + word) for word in odd + plain]
    assert alone == [" " + word for word in odd]


def test_encoders_share_one_tokenizer(tokenizer_path):
    assert read_tokenizer(tokenizer_path) is read_tokenizer(tokenizer_path)
