"""Token ids and token counts of whole texts, exactly as a tokenizer file gives them.

A byte-level tokenizer never joins what stands before a space with the word that follows it. So a
text is cut before each single space between two words, and every such pre-token is encoded alone,
once: its result is kept and looked up from then on. Keeping happens in two tiers. The frequent
pre-tokens are encoded once and broadcast, as a table of bounded size; all others go through a bounded
cache in each Python worker. Texts are cut, their different pre-tokens found and new words encoded, for many texts at once.
Pre-tokens are never shuffled.
"""

from __future__ import annotations

import base64
import re
import struct
from codecs import charmap_decode
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

#: Bytes of texts that are cut at once.
_PART = 1 << 21
_WHITE = r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
#: A space with white space or nothing beside it does not end a pre-token.
_ODD_SPACE = rf"{_WHITE} | {_WHITE}|^ | $"
_CUT = re.compile(r"(?<=\S) (?=\S)")
#: How the words of rank files are split.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space and a word, then punctuation that cannot begin a special token.
_PLAIN = re.compile(r"( [A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:;=?@\[\]^_`{}~]*)")
_WORD, _MARKS = r"[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{FF}]+", r"[!-/:;=?@\[\]^_`{}~]"
#: The same without its space, perhaps with the first word of the next line.
_PLAIN_WORDS = rf"\A{_WORD}{_MARKS}*(?:\n{_WORD}{_MARKS}*)?\z"


def pre_tokens(texts: pa.Array) -> pa.ListArray:
    """Each text (null: empty) cut before its single spaces; all but the first part lack the space they begin with."""
    texts = pc.fill_null(texts, "")
    odd = pc.match_substring_regex(texts, _ODD_SPACE)
    parts = pc.split_pattern(texts, " ")
    if not pc.any(odd).as_py():
        return parts
    cut = pa.array([_CUT.split(text) for text in texts.filter(odd).to_pylist()], parts.type)
    place, odd = np.arange(len(parts)), odd.to_numpy(zero_copy_only=False)
    place[odd] = len(parts) + np.arange(len(cut))
    return pa.concat_arrays([parts, cut]).take(pa.array(place))


@lru_cache(1)
def read_tokenizer(path: str) -> Tokenizer:
    """A file of the tokenizers library. Kept, as several encoders use it and each copy takes tens of megabytes."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def read_encoder(path: str) -> Callable[[str], list[int]]:
    """The function from text to ids of a tokenizer file: `.json` of the tokenizers library, or `.tiktoken` ranks.

    Neither adds begin or end tokens, cuts or pads.
    """
    if path.endswith(".tiktoken"):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        return tiktoken.Encoding(path, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    return piece_encoder(read_tokenizer(path))


@cache
def load_encoder(name: str) -> Callable[[str], list[int]]:
    """The encoder of a file that was sent to every executor with `SparkContext.addFile`."""
    return read_encoder(SparkFiles.get(name))


def share_tokenizer(df: DataFrame, path: str) -> str:
    """Send a tokenizer file to every executor; returns the name to load it by."""
    df.sparkSession.sparkContext.addFile(path)
    return path.rstrip("/").rpartition("/")[2]


class _ByteLetters(dict):
    """How a byte-level tokenizer writes each character, as it says itself."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.write = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, code: int) -> str:
        self[code] = "".join(part for part, _ in self.write(chr(code)))
        return self[code]


def piece_encoder(tokenizer: Tokenizer) -> Callable[[str], list[int]]:
    """A quick way to the ids of a short piece of text.

    A space, a word of Latin letters and then punctuation are two pre-tokens at most, which go straight to the
    tokenizer's merges. All else takes the usual way, as does everything unless the tokenizer splits in this manner.
    """
    model, usual, letters = tokenizer.model, tokenizer.encode, None
    if tokenizer.normalizer is None and tokenizer.pre_tokenizer is not None:
        letters = _ByteLetters(tokenizer)
        if [p for p, _ in letters.write(" aé.,")] != [" aé".translate(letters), ".,"]:
            letters = None
    merged = lambda word: [token.id for token in model.tokenize(word)]
    marks = lru_cache(100_000)(merged)

    def encode(piece: str) -> list[int]:
        found = letters is not None and _PLAIN.fullmatch(piece)
        if not found:
            return usual(piece, add_special_tokens=False).ids
        word, after = found.groups()
        ids = merged(letters[32] + word[1:] if word.isascii() else word.translate(letters))
        return ids + marks(after) if after else ids

    return encode


#: Given words, the ids of all of them in a row, and where those of each begin.
WordsEncoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def words_encoder(tokenizer: Tokenizer) -> WordsEncoder | None:
    """A quick way to the ids of many words that match `_PLAIN_WORDS`, each with a space before it.

    They are cut into pre-tokens here and go to the tokenizer's merges in one string. None unless the tokenizer is a
    byte-level one that would cut them in the same way.
    """
    if tokenizer.normalizer is not None or tokenizer.pre_tokenizer is None:
        return None
    write, vocabulary = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.get_vocab()
    # The letter that stands for each byte of these characters, as the tokenizer itself writes them.
    letters = {}
    for char in map(chr, [*range(0x80), *range(0xC0, 0x100)]):
        letters |= zip(char.encode(), "".join(part for part, _ in write(char)), strict=False)
    table = "".join(letters.get(byte, "\ufffe") for byte in range(256))
    written = lambda text: charmap_decode(text.encode(), "replace", table)[0]
    if [part for part, _ in write(" aé.,\nb;")] != list(map(written, [" aé", ".,", "\n", "b", ";"])) or not vocabulary.keys() >= set(letters.values()):
        return None
    merges = Tokenizer(tokenizer.model)
    merges.pre_tokenizer = CharDelimiterSplit(written("\t"))
    first = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
    first[[number for token, number in vocabulary.items() if token.startswith(written(" "))]] = True

    def encode(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        cut = pc.replace_substring_regex(words, rf"{_MARKS}+|\n", "\t\\0\t").to_numpy(zero_copy_only=False)
        text = written(" " + "\t ".join(cut))
        ids = np.array(merges.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")
        return ids, np.flatnonzero(first[ids])

    return encode


@cache
def load_words_encoder(name: str) -> WordsEncoder | None:
    """The `words_encoder` of a file that was sent to every executor, if it has one."""
    return words_encoder(read_tokenizer(SparkFiles.get(name))) if name.endswith(".json") else None


class PreTokenCache(dict):
    """What `encode` gives for a pre-token that follows a space; emptied when it holds `most` entries.

    With `encode_words`, new words of a part of the texts are encoded at once; `split` makes values of their ids.
    """

    def __init__(
        self,
        encode: Callable[[str], object],
        most: int = 500_000,
        encode_words: WordsEncoder | None = None,
        split: Callable[[np.ndarray, np.ndarray], list] | None = None,
    ) -> None:
        super().__init__()
        self.encode, self.most, self.frequent = encode, most, {}
        self.encode_words, self.split = encode_words, split

    def _make_room(self) -> None:
        if len(self) >= self.most + len(self.frequent):
            self.clear()
            self.update(self.frequent)

    def __missing__(self, word: str) -> object:
        self._make_room()
        value = self[word] = self.encode(" " + word)
        return value

    def values_of(self, words: pa.Array) -> list:
        """The values of different pre-tokens."""
        # By way of numpy, which makes strings several times faster than `to_pylist`.
        texts = words.to_numpy(zero_copy_only=False)
        if not self.encode_words:
            return list(map(self.__getitem__, texts))
        self._make_room()
        values = list(map(self.get, texts))
        new = np.flatnonzero([value is None for value in values])
        plain = new[pc.match_substring_regex(words.take(pa.array(new)), _PLAIN_WORDS).to_numpy(zero_copy_only=False)]
        if len(plain):
            found = self.split(*self.encode_words(words.take(pa.array(plain))))
            self.update(zip(texts[plain], found, strict=True))
            for i, value in zip(plain.tolist(), found, strict=True):
                values[i] = value
        if len(plain) < len(new):
            for i in np.setdiff1d(new, plain, assume_unique=True).tolist():
                values[i] = self[texts[i]]
        return values


def _bytes_of_words(ids: np.ndarray, begin: np.ndarray) -> list[bytes]:
    data, edges = ids.tobytes(), [*(4 * begin).tolist(), 4 * len(ids)]
    return [data[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]


def _sizes_of_words(ids: np.ndarray, begin: np.ndarray) -> list[int]:
    return np.diff(begin, append=len(ids)).tolist()


@cache
def worker_cache(name: str, as_bytes: bool) -> PreTokenCache:
    """This worker's cache for one tokenizer: numbers of ids, or the ids as little-endian 32-bit integers."""
    encode, encode_words = load_encoder(name), load_words_encoder(name)
    if as_bytes:
        return PreTokenCache(lambda piece: struct.pack(f"<{len(ids := encode(piece))}I", *ids), encode_words=encode_words, split=_bytes_of_words)
    return PreTokenCache(lambda piece: len(encode(piece)), encode_words=encode_words, split=_sizes_of_words)


def look_up(texts: pa.Array, encode: Callable[[str], object], known: PreTokenCache) -> Iterator[tuple[slice, np.ndarray, np.ndarray, list]]:
    """Cut a part of the texts at a time; for each part: its rows, where each row's pieces begin, which value each piece has, and the values."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes) // _PART
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(texts)]
    for rows in (slice(a, b) for a, b in zip(edges[:-1], edges[1:], strict=True) if b > a):
        parts = pre_tokens(texts[rows])
        begin = parts.offsets.to_numpy()[:-1] - parts.offsets[0].as_py()
        pieces = parts.flatten()
        different = pieces.dictionary_encode()
        which = different.indices.to_numpy().astype(np.int64)
        values = known.values_of(different.dictionary)
        # A text's first piece has no space before it.
        which[begin] = len(values) + np.arange(len(begin))
        values += map(encode, pieces.take(pa.array(begin)).to_pylist())
        yield rows, begin, which, values


def frequent_pre_tokens(docs: DataFrame, text: str = "text", rows: int = 2_000, most: int = 20_000) -> list[str]:
    """The most frequent pre-tokens of some `rows` texts. Which they are matters for speed only: all others are encoded where they occur."""
    some = [row[0] for row in docs.where(F.col(text).isNotNull()).select(text).take(rows)]
    counts = Counter(pre_tokens(pa.array(some, pa.string())).flatten().to_pylist())
    return [word for word, _ in counts.most_common(most)]


def token_count(docs: DataFrame, text: Column, tokenizer_path: str, frequent: list[str]) -> Column:
    """Column with the number of tokens of each text (null: 0), without added special tokens."""
    name = share_tokenizer(docs, tokenizer_path)
    encode = read_encoder(tokenizer_path)
    lengths = {word: len(encode(" " + word)) for word in frequent}
    table = docs.sparkSession.sparkContext.broadcast(lengths)

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        known = worker_cache(name, False)
        if known.frequent is not table.value:
            known.frequent = table.value
            known.update(table.value)
        first = load_encoder(name)
        sizes = [np.empty(0, dtype=np.int64)]
        for _, begin, which, values in look_up(texts, lambda piece: len(first(piece)), known):
            sizes.append(np.add.reduceat(np.array(values, dtype=np.int64)[which], begin))
        return pa.array(np.concatenate(sizes))

    return count(text)
