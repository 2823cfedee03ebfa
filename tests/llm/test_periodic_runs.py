"""Periodic runs against a search that tries every start and period."""

from __future__ import annotations

import random

import numpy as np
import pytest

from funnelcast.llm.periodic_runs import collapse_runs, find_runs


def runs_by_search(words: list, min_length: int = 6, min_periods: int = 4) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // min_periods + 1):
        same = [a == b for a, b in zip(words, words[period:])]
        start = 0
        while start < len(same):
            end = start
            while end < len(same) and same[end]:
                end += 1
            run = words[start : end + period]
            long_enough = len(run) >= max(min_length, min_periods * period)
            if long_enough and all(run[p:] != run[:-p] for p in range(1, period)):
                found.append((start, len(run), period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("seed", range(60))
def test_every_run_is_found_once(seed):
    draw = random.Random(seed)
    words = []
    while len(words) < 300:
        piece = [draw.randrange(draw.choice([2, 3, 50])) for _ in range(draw.randint(1, 30))]
        words += (piece * draw.randint(1, 9))[: draw.randint(1, 200)]
    for limits in ((6, 4), (2, 3), (20, 5)):
        assert [tuple(run) for run in find_runs(np.array(words), *limits)] == runs_by_search(words, *limits)


def test_too_few_periods_are_refused():
    with pytest.raises(ValueError, match="three periods"):
        find_runs(np.array([1, 1]), 2, 2)


def test_texts_collapse_to_one_period(spark):
    texts = {
        1: "say\tno no  no\nno no no more",
        2: "a b c " * 4 + "a",
        3: "a b c " * 3 + "a b",
        4: None,
        5: " \n",
        6: "é É é É é É é É",
        7: "w " * 20_000 + "end",
    }
    rows = [(i, text, "x") for i, text in texts.items()] + [(None, "a a a a a a", "x"), (6, texts[6], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = collapse_runs(docs, ["doc_id"]).collect()
    got = {row.doc_id: ([tuple(run) for run in row.runs], row.collapsed) for row in found}
    assert len(found) == len(rows)
    assert got == {
        1: ([(1, 6, 1)], "say no more"),
        2: ([(0, 13, 3)], "a b c"),
        3: ([], "a b c a b c a b c a b"),
        4: ([], ""),
        5: ([], ""),
        6: ([(0, 8, 2)], "é É"),
        7: ([(0, 20_000, 1)], "w end"),
        None: ([(0, 6, 1)], "a"),
    }


def test_no_documents(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string"), ["doc_id"]).count() == 0
