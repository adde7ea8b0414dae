"""BPE encoding in linear time by backtracking, and decoding by an offset table.

The encoder takes the longest token that starts at each place of a word (found by one
Aho-Corasick pass) and keeps it only if the table of compatible pairs says that merging
in order of rank could have left these two tokens side by side; else it takes the next
shorter token or steps back. What remains is exactly the result of merging pair by pair.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tradeflow.llm.shared import WordIds, WordSplitter, byte_characters, table, tokenizer, tokenizer_spec

END = "</w>"
LAST = 0x1000
WORDS = WordSplitter("'s|'t|'re|'ve|'m|'ll|'d|LETTER+|NUMBER|SYMBOL+")


class WordBpe:
    """Encoder and decoder of a lower-case BPE vocabulary with word ends."""

    def __init__(self, spec: str) -> None:
        read = json.loads(spec)
        vocabulary, merges = read["model"]["vocab"], read["model"]["merges"]
        self.special = {token["content"]: token["id"] for token in read["added_tokens"]}
        symbols = {self.marked(token): at for token, at in vocabulary.items()}
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in merges]
        self.merged = {(vocabulary[a], vocabulary[b]): vocabulary[a + b] for a, b in pairs}
        if sorted(self.merged.values()) != [*self.merged.values()]:
            raise ValueError("the vocabulary's ids don't follow its merges")
        self.parts = {at: (at, at) for at in vocabulary.values()} | {at: pair for pair, at in self.merged.items()}
        self.size = {at: len(symbol) for symbol, at in symbols.items()}
        self.shorter = {
            at: next((symbols[s[:n]] for n in range(len(s) - 1, 0, -1) if s[:n] in symbols), None)
            for s, at in symbols.items()
        }
        self.longest = ahocorasick.Automaton()
        for symbol, at in symbols.items():
            self.longest.add_word(symbol[::-1], at)
        self.longest.make_automaton()
        self.compatible: dict[tuple[int, int], bool] = {}
        self.characters = byte_characters()
        self.words = WordIds(self.encode_word)
        pieces = {at: f"{token} ".encode() for token, at in (vocabulary | self.special).items()}
        ordered = [pieces.get(at, b"") for at in range(max(pieces) + 1)]
        self.offsets = np.cumsum([0, *map(len, ordered)])
        self.bytes = np.frombuffer(b"".join(ordered), np.uint8)
        self.normalizer = tokenizer(spec).normalizer
        pattern = read["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.library_words = Split(Regex(pattern), "removed", invert=True)
        self.split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    @staticmethod
    def marked(token: str) -> str:
        """``token`` with the word end, if any, marked on its last character."""
        return token[: -len(END) - 1] + chr(ord(token[-len(END) - 1]) + LAST) if token.endswith(END) and token != END else token

    def fits(self, left: int, right: int) -> bool:
        """Whether merging by rank can leave ``left`` and ``right`` side by side.

        Undo the merges at the seam, latest first. If the two sides there could have merged
        before the merge that was just undone, they would have.
        """
        known = self.compatible.get((left, right))
        if known is not None:
            return known
        a, b, before, fits = left, right, len(self.parts), True
        while True:
            if self.merged.get((a, b), before) < before:
                fits = False
                break
            inner_a, inner_b = self.parts[a][1], self.parts[b][0]
            if inner_a == a and inner_b == b:
                break
            if inner_b == b or (inner_a != a and a > b):
                before, a = a, inner_a
            else:
                before, b = b + 1, inner_b
        self.compatible[left, right] = fits
        return fits

    def encode_word(self, word: str) -> list[int]:
        """The ids of one word."""
        symbols = word.encode().decode("latin-1").translate(self.characters)
        symbols = symbols[:-1] + chr(ord(symbols[-1]) + LAST)
        # Backwards, a match's end is a token's start; of those with one end the longest comes first.
        starts = dict(reversed([*self.longest.iter(symbols[::-1])]))
        shorter, size, fits = self.shorter, self.size, self.fits
        ids: list[int] = []
        dead: set[int] = set()
        left = len(symbols)  # characters still to encode
        token = starts[left - 1]
        while left:
            rest = left - size[token]
            if rest not in dead and (not ids or fits(ids[-1], token)):
                ids.append(token)
                left, token = rest, starts.get(rest - 1)
                continue
            while shorter[token] is None:
                dead.add(left)
                token = ids.pop()
                left += size[token]
            token = shorter[token]
        return ids

    def split_words(self, text: str) -> list[str]:
        """The words of ``text`` in lower case.

        Characters that Python's Unicode version doesn't know may be letters or have other cases
        in the library's; texts with such characters are split by the library.
        """
        if text.isascii():
            return WORDS.split(text.lower())
        if any(unicodedata.category(character) == "Cn" for character in set(text)):
            return [word for word, _ in self.library_words.pre_tokenize_str(self.normalizer.normalize_str(text))]
        return WORDS.split(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        parts = self.split.split(text) if self.split and "<|" in text else [text]
        out = []
        for part in parts:
            if part in self.special:
                out.append(np.array([self.special[part]], "<u4").tobytes())
                continue
            out.extend(map(self.words.__getitem__, self.split_words(part)))
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        """The tokens of ``ids`` with a blank between them, in UTF-8."""
        tokens = np.frombuffer(ids, "<u4")
        if not len(tokens):
            return b""
        starts = self.offsets[tokens]
        sizes = self.offsets[tokens + 1] - starts
        ends = np.cumsum(sizes)
        places = np.repeat(starts - ends + sizes, sizes)
        places += np.arange(len(places))
        return self.bytes[places[:-1]].tobytes()


@lru_cache(maxsize=2)
def word_bpe(spec: str) -> WordBpe:
    """The encoder of a tokenizer's JSON text, made once per Python worker."""
    return WordBpe(spec)


def encoded(text: Column, spec: str) -> Column:
    """The ids of ``text`` (null: none) as an array of integers.

    The encoder and the words it knows go when a task ends, as Python workers outlive tasks and
    other steps need the memory.
    """

    @F.arrow_udf(T.ArrayType(T.IntegerType(), False))
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = WordBpe(spec)
        for texts in batches:
            found = [encoder.encode(text.as_py() or "") for text in texts]
            ends = np.cumsum([0, *(len(one) // 4 for one in found)]).astype(np.int32)
            yield pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(found), "<i4")))

    return ids(text)


def round_trip_digests(text: Column, spec: str) -> Column:
    """n_tokens, and SHA-256 of the ids of ``text`` (null: empty) and of the text decoded from them."""
    fields = "n_tokens long, ids_sha256 string, decoded_sha256 string"

    @F.arrow_udf(fields)
    def digests(texts: pa.Array) -> pa.Array:
        encoder = word_bpe(spec)
        rows = []
        for text in texts:
            ids = encoder.encode(text.as_py() or "")
            rows.append((len(ids) // 4, sha256(ids).hexdigest(), sha256(encoder.decode(ids)).hexdigest()))
        columns = [[row[i] for row in rows] for i in range(3)]
        arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string()), strict=True)]
        return pa.StructArray.from_arrays(arrays, ["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every whole text of ``documents``; per document the digests of both results."""
    digests = round_trip_digests(F.col("text"), tokenizer_spec("word_bpe_49k.json"))
    return table(spark, folder, "documents").select("doc_id", digests.alias("made")).select("doc_id", "made.*")
