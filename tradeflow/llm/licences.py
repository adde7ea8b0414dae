"""Licence notices in documents, by a paragraph classifier.

A logistic regression over hashed word pairs and single words names a paragraph's licence
family. It learns from public licence texts and from licence names in usual phrases, with
words left out and numbers changed, and from a sample of at most :data:`PLAIN` paragraphs of
the corpus that name no licence. A fifth of these is held out and sets how unlikely "no
licence" must be in a notice. Whole licences of other families are held out too and set how
sure a family must be; below that it is unknown. Each notice also says whether the word
sequences of its family's names and texts confirm it.

Lines that break within a sentence are joined first. If the joined text is no notice, its
lines that look like one are judged without the others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.licence_texts import NAMES, OTHER_SENSES, OTHERS, PHRASES, TEXTS
from tradeflow.llm.shared import table
from tradeflow.llm.word_hashes import mixed, sequences, word_hashes

BUCKETS = 1 << 13
PLAIN = 2000
#: Characters kept of each paragraph to learn from.
LONGEST = 2000
COPIES = 3
FALSE = 0.002
STRICTEST, LOOSEST = 0.05, 0.5
#: The share of notices of other licences that may pass for a family, and the bounds of the limit that follows.
MISTAKEN = 0.1
LEAST_SURE, MOST_SURE = 0.5, 0.9
CONFIRMED = 0.5
NONE, UNKNOWN = "none", "unknown"

#: Single words that name a licence; any other word alone, "mit" included, is no notice.
SINGLE = {name.lower() for names in NAMES.values() for name in names if name.isalnum()} - {"mit"}
LICENSING = re.compile(r"licen[cs]|copyright|\bspdx\b|redistribut|permission", re.IGNORECASE)
#: A line break within a sentence; a blank line and a line that only names a licence end one.
WRAPPED = re.compile(r"(?<![.!?:;\n])\n(?!\s*(?:\n|\Z)|[^\w\n]*SPDX-)")


def spelled(text: str) -> str:
    """``text`` with one digit for every number, as versions and years vary."""
    return re.sub(r"\d+(?:\.\d+)*", "0", text)


def features(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct hashed words and word pairs of a text's lines: each one's bucket and line, and their number per line."""
    words, starts, data = word_hashes(spelled(text))
    breaks = np.flatnonzero(data == 10)
    paragraph = np.searchsorted(breaks, starts)
    pairs = mixed(words[:-1] * np.uint64(3) + words[1:])
    together = paragraph[:-1] == paragraph[1:]
    owner = np.concatenate([paragraph, paragraph[:-1][together]])
    buckets = (np.concatenate([words, pairs[together]]) >> np.uint64(40)) % np.uint64(BUCKETS)
    owner, buckets = np.divmod(np.unique(owner * BUCKETS + buckets.astype(np.int64)), BUCKETS)
    return buckets, owner, np.bincount(owner, minlength=len(breaks) + 1)


@dataclass
class LicenceModel:
    """The weights of each family and the word sequences of its templates.

    Notices stay below ``limit`` in their chance of no licence; families are named from ``sure`` on.
    """

    families: list[str]
    weights: np.ndarray
    bias: np.ndarray
    templates: dict[str, list[tuple[int, np.ndarray]]]
    limit: float = LOOSEST
    sure: float = LEAST_SURE

    def chances(self, text: str) -> np.ndarray:
        """The probability of each family, for each line of ``text``."""
        buckets, owner, sizes = features(text)
        scores = np.stack(
            [np.bincount(owner, column[buckets], minlength=len(sizes)) for column in self.weights.T], axis=1
        ) / np.sqrt(np.maximum(sizes, 1))[:, None]
        scores = np.exp((scores := scores + self.bias) - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)

    def similarity(self, paragraph: str, family: str) -> float:
        """The largest share of a template's word triples, or pairs if it has two words, that ``paragraph`` has."""
        words = word_hashes(spelled(paragraph))[0]
        own = {length: sequences(words, length) for length in (1, 2, 3)}
        shares = (float(np.isin(template, own[length]).mean()) for length, template in self.templates.get(family, ()))
        return max(shares, default=0.0)

    def spans(self, text: str) -> list[tuple[int, int]]:
        """The first line of each notice and the one after its last."""
        joined = WRAPPED.sub(" ", text)
        whole = self.chances(joined)[:, 0] < self.limit
        if joined == text:
            return [(at, at + 1) for at in np.flatnonzero(whole).tolist()]
        data = np.frombuffer(text.encode(), np.uint8)
        kept = np.frombuffer(joined.encode(), np.uint8)[data == 10] == 10
        owner = np.append(0, np.cumsum(kept))
        found = [(int(np.searchsorted(owner, at)), int(np.searchsorted(owner, at, "right"))) for at in np.flatnonzero(whole)]
        likely = np.flatnonzero((self.chances(text)[:, 0] < LOOSEST) & ~whole[owner])
        for run in np.split(likely, np.flatnonzero((np.diff(likely) > 1) | (np.diff(owner[likely]) > 0)) + 1):
            if len(run):
                found.append((int(run[0]), int(run[-1]) + 1))
        return sorted(found)

    def notices(self, text: str) -> list[tuple[int, str, str, float, float, bool]]:
        """First line, text, family, probability, template similarity and confirmation of each notice."""
        spans = self.spans(text)
        lines = text.split("\n") if spans else []
        out = []
        for first, end in spans:
            chances = self.chances(" ".join(lines[first:end]))[0]
            words = {word.lower() for word in re.findall(r"\w+", " ".join(lines[first:end]))}
            if chances[0] >= self.limit or (len(words) < 2 and not words <= SINGLE):
                continue
            family, chance = self.families[best := int(chances[1:].argmax()) + 1], float(chances[best])
            if chance < self.sure:
                family = UNKNOWN
            notice = "\n".join(lines[first:end])
            similarity = self.similarity(notice, family)
            out.append((first, notice, family, chance, similarity, similarity > CONFIRMED))
        return out


def examples() -> tuple[list[str], list[str]]:
    """Notices to learn from and their families; words of notices that stand alone name no licence, unless they are a name."""
    texts, labels = [], []
    for family, names in NAMES.items():
        notices = [*TEXTS[family], *(phrase.format(name) for name in names for phrase in PHRASES if name != "MIT" or phrase != "{}")]
        texts += notices
        labels += [family] * len(notices)
    alone = sorted({word.lower() for text in texts for word in re.findall(r"\w+", text)} - SINGLE)
    plain = [*alone, *OTHER_SENSES]
    return texts + plain, labels + [NONE] * len(plain)


def template(text: str) -> tuple[int, np.ndarray]:
    """The word triples of ``text``, or the one run of its words if it has fewer, and their length."""
    words = word_hashes(spelled(text))[0]
    length = min(3, len(words))
    return length, sequences(words, length)


def fit(plain: list[str]) -> LicenceModel:
    """Learn from public licences and from ``plain`` paragraphs without a licence."""
    random, texts, labels = np.random.default_rng(3), [], []
    families = [NONE, *NAMES]
    for text, family in zip(*examples(), strict=True):
        for copy in range(COPIES if family != NONE else 1):
            words = np.array(text.split())
            kept = words[random.random(len(words)) > 0.1 * copy] if len(words) > 5 else words
            texts.append(" ".join(kept) or text)
            labels.append(families.index(family))
    tested = random.random(len(plain)) < 0.2
    texts += [text for text, test in zip(plain, tested, strict=True) if not test]
    labels += [0] * (len(texts) - len(labels))
    rows = np.zeros((len(texts), BUCKETS), np.float32)
    for at, text in enumerate(texts):
        buckets, _, sizes = features(text.replace("\n", " "))
        np.add.at(rows[at], buckets, 1 / np.sqrt(max(int(sizes.sum()), 1)))
    target = np.eye(len(families), dtype=np.float32)[labels]
    balance = (len(texts) / len(families) / np.maximum(target.sum(0), 1))[labels][:, None]
    weights, bias = np.zeros((BUCKETS, len(families)), np.float32), np.zeros(len(families), np.float32)
    for _ in range(300):
        scores = rows @ weights + bias
        chance = np.exp(scores - scores.max(1, keepdims=True))
        error = (chance / chance.sum(1, keepdims=True) - target) * balance / len(texts)
        weights -= 20 * (rows.T @ error + 1e-5 * weights)
        bias -= 2 * error.sum(0)
    templates = {family: [template(text) for text in (*TEXTS[family], *NAMES[family])] for family in NAMES}
    model = LicenceModel(families, weights.astype(np.float64), bias, templates)
    held_out = [text.replace("\n", " ").split() for text, test in zip(plain, tested, strict=True) if test]
    pieces = {" ".join(words[:size]) for words in held_out for size in (1, 3, 6, 12, len(words))}
    if pieces:
        chances = model.chances("\n".join(sorted(pieces)))[:, 0]
        model.limit = float(np.clip(np.quantile(chances, FALSE), STRICTEST, LOOSEST))
    others = [phrase.format(name) for name in OTHERS for phrase in PHRASES]
    known = [at for at, family in enumerate(families) if family not in (NONE, UNKNOWN)]
    mistaken = model.chances("\n".join(others))[:, known].max(1)
    model.sure = float(np.clip(np.quantile(mistaken, 1 - MISTAKEN), LEAST_SURE, MOST_SURE))
    return model


def plain_paragraphs(documents: DataFrame) -> list[str]:
    """Up to :data:`PLAIN` paragraphs, or their first words, that name no licence; one each of the documents with the lowest hashes."""
    lines = F.split(F.regexp_replace("text", r"\s*\n\s*", "\n"), "\n")
    longest = F.substring(F.array_max(F.transform(lines, lambda line: F.struct(F.length(line).alias("size"), line.alias("line"))))["line"], 1, LONGEST)
    # About twice as many documents as needed pass the hash threshold; only their texts are cut, and only the lines meet.
    share = min(1.0, 2 * PLAIN / max(documents.count(), 1))
    key = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 31))
    few = documents.where(F.col("text").isNotNull() & (key < int(share * (1 << 31))))
    keyed = few.select(key.alias("key"), "doc_id", longest.alias("line"))
    found = []
    for at, row in enumerate(keyed.orderBy("key", "doc_id").limit(PLAIN).toLocalIterator()):
        found.append(" ".join(row.line.split()[: (1, 3, 6, 12, 300)[at % 5]]))
    return [line for line in found if line and not LICENSING.search(line)]


def scan(documents: DataFrame, model: LicenceModel) -> DataFrame:
    """One row per licence notice in ``text``: doc_id, paragraph (its first line, from 0), notice, family, probability, similarity, confirmed.

    Whole texts are read, of any length; null and empty ones hold no notice. Other columns don't matter.
    """

    def notices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (doc_id, *notice)
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True)
                for notice in model.notices(text.as_py() or "")
            ]
            columns = [[row[i] for row in rows] for i in range(7)]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64(), pa.float64(), pa.bool_()]
            names = ["doc_id", "paragraph", "notice", "family", "probability", "similarity", "confirmed"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        notices,
        "doc_id long, paragraph long, notice string, family string, probability double, similarity double, confirmed boolean",
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, and whether a template confirms it."""
    documents = table(spark, folder, "documents")
    return scan(documents, fit(plain_paragraphs(documents)))
