"""Finds stretches of text that repeat the same words over and over, and collapses them.

Generated or scraped text gets stuck: "buy now buy now buy now ...".  A run is a stretch whose
words repeat with a period: words one period apart are the same.  In a run of at least three
periods, a sequence of words as long as the period occurs again exactly one period on, and
nowhere in between.  So for periods from ``s`` up to ``2 s`` the sequences of ``2 s`` words are
indexed, which every such run must repeat, and each is paired with its next occurrence in the
text.  Pairs with the same distance at neighbouring places cover one another; each such chain
is one run, taken from its first pair to the end of its last.  Sequences that occur once are
dropped before longer ones are looked at, so ordinary text is done after two or three steps.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from funnelcast.llm.common import per_text


def find_runs(words: np.ndarray, min_length: int, min_periods: int) -> np.ndarray:
    """Start, length and period of every run in a sequence of numbers, by start, then period."""
    if min_periods < 3:
        raise ValueError("a run must be at least three periods long")
    _, names, counts = np.unique(words, return_inverse=True, return_counts=True)
    names = np.where(counts[names] > 1, names, -1)
    at = np.flatnonzero(names >= 0)
    size, found = 1, [np.zeros((0, 3), np.int64)]
    while len(at):
        # Sequences of 2 * size words at ``at``: two neighbouring ones of ``size`` words.
        at = at[at + size < len(words)]
        at = at[names[at + size] >= 0]
        pairs = names[at] * len(words) + names[at + size]
        _, longer, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        names[:] = -1
        names[at] = np.where(counts[longer] > 1, longer, -1)
        at = at[counts[longer] > 1]
        order = np.argsort(names[at], kind="stable")
        here, following = at[order][:-1], at[order][1:]
        lag = following - here
        paired = (names[here] == names[following]) & (lag >= size) & (lag < 2 * size)
        here, lag = here[paired], lag[paired]
        order = np.lexsort((here, lag))
        here, lag = here[order], lag[order]
        uncovered = np.ones(len(here), bool)
        uncovered[1:] = (lag[1:] != lag[:-1]) | (here[1:] != here[:-1] + 1)
        first = np.flatnonzero(uncovered)
        last = np.append(first[1:], len(here)) - 1 if len(first) else first
        length = here[last] + 2 * size + lag[last] - here[first]
        long_enough = length >= np.maximum(min_length, min_periods * lag[first])
        found.append(np.column_stack([here[first], length, lag[first]])[long_enough])
        size *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(docs: DataFrame, keep: list[str], min_length: int = 6, min_periods: int = 4) -> DataFrame:
    """The ``keep`` columns of every document, the runs in its ``text`` and the text without their repeats.

    ``runs`` lists start (word number from 0), length and period, all in words, of every run
    that is at least ``min_length`` words and ``min_periods`` periods long, by start, then
    period.  A run goes as far as its words repeat, and its period is the smallest one.
    ``collapsed`` keeps the first period of each run, with one space between words.

    Words are split at ASCII white space and compared as they are.  Null and empty texts have
    no runs and collapse to an empty text.  Rows are independent of one another, so repeated
    rows get equal results.
    """

    def collapse(texts: list[str | None]) -> dict:
        split = [(text or "").encode().split() for text in texts]
        ends = np.cumsum([0, *map(len, split)])
        codes, distinct = pd.factorize(np.array([word for words in split for word in words], object))
        # The same word in two texts gets two numbers, so nothing repeats across texts.
        owner = np.repeat(np.arange(len(split)), np.diff(ends))
        runs = find_runs(owner * max(len(distinct), 1) + codes, min_length, min_periods)
        repeats = np.zeros(ends[-1] + 1, np.int64)
        np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
        np.add.at(repeats, runs[:, 0] + runs[:, 1], -1)
        dropped = np.cumsum(repeats) > 0
        cuts = np.searchsorted(runs[:, 0], ends)
        listed, collapsed = [], []
        for words, (start, end), (low, high) in zip(split, pairwise(ends), pairwise(cuts), strict=True):
            own = runs[low:high] - [start, 0, 0]
            listed.append([{"start": s, "length": n, "period": p} for s, n, p in own.tolist()])
            kept = words if low == high else [w for w, drop in zip(words, dropped[start:end], strict=True) if not drop]
            collapsed.append(b" ".join(kept).decode())
        return {"runs": listed, "collapsed": collapsed}

    schema = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return per_text(docs, keep, collapse, schema)
