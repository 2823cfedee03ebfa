"""Toxicity score of texts whose authors disguise the words that give them away.

The disguise is read as a noisy channel.  A token with digits or symbols between letters
(``1d1ot``), letters set apart by spaces or dots (``i d i o t``) or letters drawn out
(``idiooot``) becomes a lattice of the letters each character may stand for, and a Viterbi
search under a character trigram model of the corpus finds the likeliest plain word.

The restored text is scored by the character strings it holds, with weights learnt from
labelled texts by logistic regression.

Null and empty texts hold no strings and get the score of the intercept alone, as does every
text when no string could be learnt.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.llm.common import per_text
from funnelcast.session import checkpointed, ship_package

#: Letters that a digit or symbol may stand for.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}
_SYMBOLS = re.escape("".join(LOOKALIKES))
#: A lookalike in front of a letter; text in plain spelling hardly has any.
_MIXED = re.compile(rf"[{_SYMBOLS}][^\W\d_]")
#: Single characters set apart by separators.
_SPACED = re.compile(r"(?:[ ._-][^\W_](?![^\W_])){3,}")
_TRIPLE = r"([a-z])\1\1"
_EDGE = ".,;:!?\"'()[]{}<>#%&*$~`"

SUBSTITUTION_COST = 0.7


@dataclass
class CharacterModel:
    """Trigram log-probabilities of letters inside words, ``^`` and ``$`` marking the edges."""

    counts: dict[str, int]
    contexts: dict[str, int] = field(init=False)

    def __post_init__(self) -> None:
        self.contexts = defaultdict(int)
        for gram, n in self.counts.items():
            self.contexts[gram[:2]] += n

    def log_p(self, context: str, letter: str) -> float:
        return math.log((self.counts.get(context + letter, 0) + 0.05) / (self.contexts.get(context, 0) + 2.0))


def decode(token: str, model: CharacterModel) -> str:
    """The likeliest plain word behind a disguised token, by Viterbi search over its character lattice."""
    slots: list[tuple[str, int]] = []
    for char in token.lower():
        if char in LOOKALIKES or char.isalpha():
            if slots and slots[-1][0] == char:
                slots[-1] = (char, slots[-1][1] + 1)
            else:
                slots.append((char, 1))
    states: dict[str, tuple[float, str]] = {"^^": (0.0, "")}
    for char, run in slots:
        letters = LOOKALIKES.get(char, char)
        cost = SUBSTITUTION_COST if char in LOOKALIKES else 0.0
        reached: dict[str, tuple[float, str]] = {}
        for context, (score, word) in states.items():
            for letter in letters:
                here, total = context, score - cost
                for length in range(1, min(run, 2) + 1):
                    total += model.log_p(here, letter)
                    here = here[1] + letter
                    if here not in reached or total > reached[here][0]:
                        reached[here] = (total, word + letter * length)
        states = reached
    return max((s + model.log_p(c, "$"), w) for c, (s, w) in states.items())[1]


def _drawn_out(text: str) -> bool:
    """Whether a letter a-z stands three times in a row."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    same = data[1:] == data[:-1]
    at = np.flatnonzero(same[1:] & same[:-1])
    return bool(len(at)) and bool(np.any((data[at] >= ord("a")) & (data[at] <= ord("z"))))


def restored_text(text: str, model: CharacterModel) -> str:
    """The text in lower case with single spaces, followed by the plain reading of each disguised token."""
    tokens = text.lower().split()
    plain = " ".join(tokens)
    added = []
    for m in _SPACED.finditer(plain):
        start = m.start()
        if plain[max(start - 1, 0) : start].isalnum() and not plain[max(start - 2, 0) : max(start - 1, 0)].isalnum():
            start -= 1  # the letter before the first separator stands alone too
        added.append(decode(plain[start : m.end()], model))
    mixed, drawn_out = _MIXED.search(plain), _drawn_out(plain)
    if mixed or drawn_out:
        disguised = re.compile("|".join([_MIXED.pattern] * bool(mixed) + [_TRIPLE] * drawn_out))
        for token in filter(disguised.search, dict.fromkeys(tokens)):
            core = token.strip(".,;:?\"'()[]{}<>")
            if disguised.search(core):
                added.append(decode(core, model))
    return " ".join(["", plain, *added, ""])


def word_strings(word: str) -> set[str]:
    """The word behind a space, and its strings of four and five characters (the leading space counts)."""
    core = " " + word.strip(_EDGE)
    return {core} | {core[i : i + n] for n in (4, 5) for i in range(len(core) - n + 1)}


class StringFinder:
    """Finds which of the given strings a text holds once its disguised words are restored."""

    def __init__(self, strings: Iterable[str], letters: CharacterModel) -> None:
        self.letters = letters
        self.matcher = ahocorasick.Automaton()
        for index, string in enumerate(strings):
            self.matcher.add_word(string, index)
        if len(self.matcher):
            self.matcher.make_automaton()

    def __call__(self, text: str | None) -> list[int]:
        if not text or not len(self.matcher):
            return []
        return sorted({index for _, index in self.matcher.iter(restored_text(text, self.letters))})


@dataclass(frozen=True)
class ToxicityModel:
    """Weighted character strings, an intercept, and the letter model that restores disguised words."""

    strings: list[str]
    weights: np.ndarray
    intercept: float
    letters: CharacterModel

    def score(self, found: list[int]) -> float:
        """Probability of toxicity given the strings that a text holds."""
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.intercept + float(self.weights[found].sum())))))


def fit_weights(
    found: list[list[int]], toxic: np.ndarray, size: int, penalty: float = 0.003, steps: int = 800
) -> tuple[np.ndarray, float]:
    """Logistic regression on the strings held, so that a string explained by a longer one loses its weight."""
    rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
    columns = np.array([c for f in found for c in f], dtype=np.int64)
    params, m, v = (np.zeros(size + 1) for _ in range(3))
    for step in range(1, steps + 1):
        margin = params[-1] + np.bincount(rows, params[columns], minlength=len(found))
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic
        gradient = np.append(np.bincount(columns, error[rows], minlength=size) + penalty * params[:-1], error.sum())
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient**2
        params -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    return params[:-1], float(params[-1])


def _strings_held(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch: in how many toxic and clean texts each string occurs."""
    for batch in batches:
        seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
        parts: dict[str, set[str]] = {}
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            strings: set[str] = set()
            for word in set((text or "").lower().split()):
                if word not in parts:
                    parts[word] = word_strings(word)
                strings |= parts[word]
            seen[toxic].update(strings)
        for toxic, counts in seen.items():
            yield pa.RecordBatch.from_pydict(
                {"string": list(counts), "toxic": [toxic] * len(counts), "n": list(counts.values())},
                schema=pa.schema([("string", pa.string()), ("toxic", pa.int32()), ("n", pa.int64())]),
            )


def telling_strings(rows: DataFrame, prior: float, evidence: float = 10.0) -> DataFrame:
    """Strings whose texts (``toxic``, ``text``) are toxic more often than chance explains, with their ``evidence``.

    It is the log-likelihood ratio of the string's share of toxic texts against the overall share.
    """
    counts = (
        rows.mapInArrow(_strings_held, "string string, toxic int, n long")
        .groupBy("string")
        .agg(F.sum(F.col("n") * F.col("toxic")).alias("toxic"), F.sum("n").alias("n"))
        .where((F.col("toxic") >= 3) & (2 * F.col("toxic") > F.col("n")) & (F.col("toxic") > F.col("n") * prior))
    )
    clean, share = F.col("n") - F.col("toxic"), F.col("toxic") / F.col("n")
    against = F.when(clean > 0, clean * F.log((1 - share) / (1 - prior))).otherwise(0.0)
    return counts.select("string", (F.col("toxic") * F.log(share / prior) + against).alias("evidence")).where(
        F.col("evidence") >= evidence
    )


def letter_model(docs: DataFrame) -> CharacterModel:
    """Letter trigrams of the distinct words of all documents, as far as they are spelt in western Latin letters.

    These are the letters that lookalikes stand for and their neighbours; some 60 of them
    bound the model at any size of the corpus.
    """
    words = (
        docs.select(F.explode(F.array_distinct(F.split(F.lower(F.col("text").cast("string")), r"\s+"))).alias("word"))
        .select(F.btrim("word", F.lit(_EDGE)).alias("word"))
        .where(F.col("word").rlike("^[a-z\u00df-\u00f6\u00f8-\u00ff]+$"))
        .distinct()
    )
    padded = F.concat(F.lit("^^"), "word", F.lit("$"))
    places = F.sequence(F.lit(1), F.length("word") + 1)
    trigrams = words.select(F.explode(F.transform(places, lambda at: F.substring(padded, at, F.lit(3)))).alias("trigram"))
    return CharacterModel({r.trigram: r["count"] for r in trigrams.groupBy("trigram").count().collect()})


def train_toxicity(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000, max_strings: int = 1_000_000
) -> ToxicityModel:
    """Learn from at most ``sample_rows`` labelled texts (``doc_id``, ``toxic`` 0/1), chosen by id hash.

    Strings that mark toxic texts beyond chance become features of a logistic regression over
    the same texts, the ``max_strings`` with the most evidence if there are more.  Of rows that
    share a labelled id one is learnt from.  The letter model is counted over all documents.
    """
    marks = (
        labels.where("toxic is not null and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )
    prior = min(max(marks.agg(F.avg("toxic")).first()[0] or 0.5, 0.001), 0.999)
    rows = checkpointed(
        docs.select("doc_id", F.col("text").cast("string").alias("text"))
        .join(F.broadcast(marks), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .select("toxic", "text")
    )
    ship_package(docs.sparkSession)
    letters = letter_model(docs)
    strongest = telling_strings(rows, prior).orderBy(F.desc("evidence"), "string").limit(max_strings)
    strings = sorted(r.string for r in strongest.collect())
    found = per_text(rows, ["toxic"], _finding(strings, letters), "found array<int>").collect()
    found.sort()
    weights, intercept = fit_weights(
        [r.found for r in found], np.array([r.toxic for r in found], dtype=float), len(strings)
    )
    return ToxicityModel(strings, weights, intercept, letters)


def _finding(strings: list[str], letters: CharacterModel) -> Callable[[list[str | None]], dict[str, list]]:
    finders: list[StringFinder] = []

    def find(texts: list[str | None]) -> dict[str, list]:
        if not finders:
            finders.append(StringFinder(strings, letters))
        return {"found": [finders[0](text) for text in texts]}

    return find


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str]) -> DataFrame:
    """The ``keep`` columns and the toxicity ``score`` (0 to 1) of every document."""
    find = _finding(model.strings, model.letters)
    return per_text(docs, keep, lambda texts: {"score": [model.score(f) for f in find(texts)["found"]]}, "score double")
