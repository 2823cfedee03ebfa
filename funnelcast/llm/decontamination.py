"""Benchmark decontamination: documents that hold a benchmark item, word for word or edited.

Edit distance is hard to index, so texts are embedded first: a random walk (CGK) reads a
window of words, copying the current word at each step and moving on by a coin that depends
on step and word.  Walks over two similar windows fall back into step after each edit, so
few edits leave few differing places.  Sampling some places of each walk gives hash keys on
which an item and an edited copy agree with known probability; enough walks reach the target
recall.  Every meeting is verified by the exact edit distance in words.

Long walks drift apart, so items of more than forty words are walked over in segments.  One
of them has no more than its share of the edits, which keeps the recall at every length.

Windows start at every word and are as long as the segments of their length class.  Windows
where no copy can be are skipped before the walks: with k edits allowed, one of k + 1 pieces
of the segment must still stand there unchanged, among enough other words of the benchmark.

Items of fewer than five words allow no edit and are looked up word for word.  In scripts
without spaces between words every character counts as a word.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.session import ship_package

#: Thai to Lao, Burmese, Khmer, kana, Chinese characters and their supplements.
_UNSPACED = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_ANY_UNSPACED = re.compile(f"[{_UNSPACED}]")
_WORD = re.compile(r"\w+")
_WORD_OR_CHARACTER = re.compile(rf"[{_UNSPACED}]|[^\W{_UNSPACED}]+")
#: Shorter items allow no edit at the usual threshold.
MIN_WORDS = 5
SEGMENT_WORDS = 40
SAMPLED_PLACES = 3
#: Share of walk places on which a segment and a copy at the similarity threshold still agree.
AGREEMENT = 0.5


def words_in(text: str | None) -> list[str]:
    """Lower-cased words; single characters where a script sets no spaces."""
    text = (text or "").lower()
    spaced = text.isascii() or not _ANY_UNSPACED.search(text)
    return (_WORD if spaced else _WORD_OR_CHARACTER).findall(text)


def walks_needed(recall: float) -> int:
    """Walks after which a copy at the threshold has met its item with the given probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - AGREEMENT**SAMPLED_PLACES))


def _coins(words: np.ndarray, step: int, walk: int) -> np.ndarray:
    """One pseudo-random bit per word for a step of a walk."""
    x = words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64((step * 1_000_003 + walk * 7_919 + 1) * 0x632BE5AB)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((x >> np.uint64(40)) & np.uint64(1)).astype(np.int64)


def walk_keys(words: np.ndarray, starts: np.ndarray, length: int, walks: int) -> np.ndarray:
    """Hash keys (window by walk) of the windows of ``length`` words that begin at ``starts``."""
    keys = np.zeros((len(starts), walks), np.uint64)
    for walk in range(walks):
        rng = np.random.default_rng((length, walk))
        places = set(rng.choice(max(SAMPLED_PLACES, int(1.6 * length)), SAMPLED_PLACES, replace=False).tolist())
        at = starts.copy()
        for step in range(max(places) + 1):
            here = words[np.minimum(at, len(words) - 1)]
            if step in places:
                keys[:, walk] = (keys[:, walk] * np.uint64(0x100000001B3)) ^ (here.astype(np.uint64) + np.uint64(step + 1))
            at += _coins(here, step, walk)
    return keys


def stretch_codes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every stretch of ``size`` words."""
    codes = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        codes = codes * np.uint64(0x100000001B3) + words[i : i + len(codes)].astype(np.uint64)
    return codes


def infix_distance(pattern: list, text: list) -> tuple[int, int]:
    """Least edit distance between the pattern and any stretch of the text, and where that stretch ends.

    Bit-parallel dynamic programming: one integer holds a whole column of differences.
    """
    places: dict = defaultdict(int)
    for i, word in enumerate(pattern):
        places[word] |= 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, score = full, 0, len(pattern)
    best = (score, 0)
    for end, word in enumerate(text, 1):
        same = places.get(word, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right, left = down | ~(diagonal | up) & full, up & diagonal
        score += bool(right & top) - bool(left & top)
        right, left = (right << 1) & full, (left << 1) & full
        up, down = left | ~(diagonal | right) & full, right & diagonal
        best = min(best, (score, end))
    return best


class Lookup:
    """Sorted keys with a value each; a key may repeat."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(keys, kind="stable")
        self.keys, self.values = keys[order], values[order]

    def has(self, keys: np.ndarray) -> np.ndarray:
        """Which of the keys are known."""
        return self.keys[np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)] == keys

    def __getitem__(self, key: np.uint64) -> list:
        return self.values[np.searchsorted(self.keys, key) : np.searchsorted(self.keys, key, "right")].tolist()


class ItemIndex:
    """Walk keys of the segments of benchmark items by length class, and what the window filter needs."""

    def __init__(self, items: list[tuple[int, str]], similarity: float, recall: float) -> None:
        self.similarity = similarity
        self.walks = walks_needed(recall)
        self.numbers: dict[str, int] = {}
        self.items: list[tuple[int, np.ndarray]] = []
        #: (item, first word in the item, words, edits allowed)
        self.segments: list[tuple[int, int, int, int]] = []
        short, classes, pieces = defaultdict(list), defaultdict(list), defaultdict(list)
        for item_id, text in items:
            words = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_in(text)], np.int32)
            if not len(words):
                continue
            place = len(self.items)
            self.items.append((item_id, words))
            if len(words) < MIN_WORDS and not self.allowed(words):
                short[len(words)].append((stretch_codes(words, len(words))[0], place))
                continue
            first, parts = 0, math.ceil(len(words) / SEGMENT_WORDS)
            for part in np.array_split(words, parts):
                edits = self.allowed(words) // parts
                size = max(1, len(part) // (edits + 1))
                pieces[size].append(stretch_codes(part, size)[::size])
                classes[self.walked(len(part))].append(len(self.segments))
                self.segments.append((place, first, len(part), edits))
                first += len(part)
        self.short = {n: Lookup(*(np.array(c, t) for c, t in zip(zip(*rows), (np.uint64, np.int64)))) for n, rows in short.items()}
        self.pieces = {size: np.unique(np.concatenate(codes)) for size, codes in pieces.items()}
        self.classes = {length: self._walk_all(length, members) for length, members in classes.items()}

    @staticmethod
    def walked(words: int) -> int:
        """Words of a segment that the walks of its length class cover."""
        return min(words, int(MIN_WORDS * 1.25 ** int(math.log(max(words, MIN_WORDS) / MIN_WORDS, 1.25) + 1e-9)))

    def _walk_all(self, length: int, members: list[int]) -> tuple[Lookup, int]:
        """The segments of a class by walk key, and the most edits that one of them allows."""
        row = 3 * length
        words = np.zeros((len(members), row), np.int64)
        for i, member in enumerate(members):
            place, first, size, _ = self.segments[member]
            words[i, :size] = self.items[place][1][first : first + size]
        keys = walk_keys(words.ravel(), np.arange(len(members)) * row, length, self.walks)
        keys ^= np.arange(self.walks, dtype=np.uint64)
        return Lookup(keys.ravel(), np.repeat(members, self.walks)), max(self.segments[m][3] for m in members)

    def allowed(self, item: np.ndarray) -> int:
        """Edits within the similarity threshold."""
        return int((1 - self.similarity) * len(item) + 1e-9)

    def matches(self, texts: list[str | None]) -> list[tuple[int, int, float, int, int]]:
        """(text, item, similarity, first word, words) of the best copy of each item in each text."""
        numbers, firsts = [], []
        for text in texts:
            firsts.append(len(numbers))
            numbers += [self.numbers.get(word, 0) for word in words_in(text)]
            numbers += [0] * (2 * SEGMENT_WORDS)
        words, firsts = np.array(numbers, dtype=np.int64), np.array([*firsts, len(numbers)])
        found: dict[tuple[int, int], tuple[float, int, int]] = {}
        for size, lookup in self.short.items():
            codes = stretch_codes(words, size)
            at = np.flatnonzero(lookup.has(codes))
            text = np.searchsorted(firsts, at, "right") - 1
            # The first copy in a text is enough: all are word for word.
            for i in np.unique(np.stack([text.astype(np.uint64), codes[at]]), axis=1, return_index=True)[1].tolist():
                for place in lookup[codes[at[i]]]:
                    found[int(text[i]), place] = (1.0, int(at[i] - firsts[text[i]]), size)
        known = np.concatenate([[0], np.cumsum(words > 0)])
        intact = np.zeros(len(words) + 1, np.int64)
        for size, table in self.pieces.items():
            codes = stretch_codes(words, size)
            at = np.flatnonzero(words[: len(codes)])
            intact[at + 1] += table[np.minimum(np.searchsorted(table, codes[at]), len(table) - 1)] == codes[at]
        intact = np.cumsum(intact)
        tried: set[tuple[int, int]] = set()
        for length, (lookup, edits) in self.classes.items():
            starts = np.flatnonzero(known[length:] - known[:-length] >= length - edits)
            ends = np.minimum(starts + int(1.5 * length) + 1, len(words))  # segments of this class are up to a quarter longer
            starts = starts[intact[ends] > intact[starts]]
            for part in np.array_split(starts, len(starts) // 200_000 + 1):
                keys = walk_keys(words, part, length, self.walks) ^ np.arange(self.walks, dtype=np.uint64)
                for row, walk in zip(*np.nonzero(lookup.has(keys)), strict=True):
                    for segment in lookup[keys[row, walk]]:
                        place, first, _, _ = self.segments[segment]
                        near = self.allowed(self.items[place][1]) + 1
                        start = (int(part[row]) - first) // near * near
                        if (start, place) not in tried:
                            tried.add((start, place))
                            text = int(np.searchsorted(firsts, part[row], "right")) - 1
                            self._verify(words, start, place, text, firsts, found)
        return [(text, item, *best) for (text, item), best in found.items()]

    def _verify(self, words: np.ndarray, start: int, place: int, text: int, firsts: np.ndarray, found: dict) -> None:
        """Keeps the copy of an item that begins within its edits of ``start``, if it is one and the best so far."""
        item = self.items[place][1].tolist()
        allowed = self.allowed(item)
        begin = max(int(firsts[text]), start - allowed)
        stretch = words[begin : min(int(firsts[text + 1]), start + len(item) + 3 * allowed)].tolist()
        if len(set(item) & set(stretch)) < len(set(item)) - allowed:
            return
        distance, end = infix_distance(item, stretch)
        if distance <= allowed:
            size = infix_distance(item[::-1], stretch[:end][::-1])[1]
            best = (1 - distance / len(item), begin + end - size - int(firsts[text]), size)
            if (text, place) not in found or best[0] > found[text, place][0]:
                found[text, place] = best


def find_benchmark_items(
    docs: DataFrame, items: DataFrame, similarity: float = 0.8, recall: float = 0.99, block_items: int = 100_000
) -> DataFrame:
    """Documents (``doc_id``, ``text``) that hold a benchmark item (``item_id``, ``text``).

    Returns ``doc_id``, ``item_id``, ``similarity`` (one less the edited share of the item's
    words), and the stretch in words of ``doc_id``'s best copy.  Items of fewer than five
    words must stand there word for word, so leave out those that ordinary text holds.

    One scan of the documents searches ``block_items`` items; larger benchmarks take several, so
    that the index sent to the tasks stays bounded.  Null and empty texts match nothing, repeated
    items count once, and a document that repeats is reported as often as it stands there.
    """
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct()
    ship_package(docs.sparkSession)
    schema = docs.select("doc_id").schema.add("item_id", "long").add("similarity", "double")
    schema = schema.add("first_word", "integer").add("n_words", "integer")
    blocks = max(1, math.ceil(items.count() / block_items))
    block_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    parts = []
    for block in range(blocks):
        rows = items.where(block_of == block).collect()
        index = ItemIndex([tuple(row) for row in rows], similarity, recall)
        parts.append(docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(_search(index), schema))
    return reduce(DataFrame.unionByName, parts)


def _search(index: ItemIndex):
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 4000):
                part = batch.slice(at, 4000)
                rows = index.matches(part.column("text").to_pylist()) if index.items else []
                ids = part.column("doc_id").take(pa.array([r[0] for r in rows], pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [
                        ids,
                        pa.array([index.items[r[1]][0] for r in rows], pa.int64()),
                        pa.array([r[2] for r in rows], pa.float64()),
                        pa.array([r[3] for r in rows], pa.int32()),
                        pa.array([r[4] for r in rows], pa.int32()),
                    ],
                    names=["doc_id", "item_id", "similarity", "first_word", "n_words"],
                )

    return run
