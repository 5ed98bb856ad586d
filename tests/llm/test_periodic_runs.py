"""Runs of repeated words against a search through all stretches."""

import random

import numpy as np
import pytest

from pedalflow.llm.periodic_runs import collapse_runs, equal_stretches


def all_runs(words):
    """Maximal stretches by comparing all words at each period, smallest periods first."""
    ids, found = np.unique(np.array(words, dtype=object), return_inverse=True)[1], {}
    for period in range(1, len(words) // 4 + 1):
        same = np.concatenate([[0], ids[period:] == ids[:-period], [0]]).astype(int)
        for first, last in zip(np.flatnonzero(np.diff(same) == 1).tolist(), np.flatnonzero(np.diff(same) == -1).tolist()):
            if last - first + period >= max(6, 4 * period):
                found.setdefault((first, last - first + period), period)
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs))


def made_up(draw):
    """Words with runs of many periods, some inside others."""
    words = draw.choices("abcdefgh", k=draw.randrange(40))
    for _ in range(draw.randrange(4)):
        root = draw.choices("abcde", k=draw.choice([1, 1, 2, 3, 5, 8, 13, 31]))
        words += (root * 9)[:draw.randrange(1, 9 * len(root) + 1)] + draw.choices("abxyz", k=draw.randrange(6))
    return words


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in texts], "doc_id long, text string, runs string, first string")


@pytest.mark.parametrize("tile", [1 << 16, 64])
def test_runs_equal_a_search_through_all(spark, tile):
    draw = random.Random(tile)
    texts = {i: made_up(draw) for i in range(200)}
    texts[200] = ["na"] * 700 + ["Na"] * 5
    texts[201] = ["a", "b", "a", "a", "b"] * 90
    rows = collapse_runs(table(spark, [(i, "\n ".join(words)) for i, words in texts.items()]), tile).collect()
    assert len(rows) == len(texts)
    for row in rows:
        runs = all_runs(texts[row.doc_id])
        assert [tuple(r) for r in row.runs] == runs, row.doc_id
        assert row.text == collapsed(texts[row.doc_id], runs) and row.first == "y"


def test_odd_rows(spark):
    again = "go " * 8
    rows = [(1, None), (2, ""), (3, " \t"), (4, again), (4, again), (4, "other text"), (None, again), (5, "é é " * 6)]
    got = sorted(((r.doc_id or 0, r.text, [tuple(x) for x in r.runs]) for r in collapse_runs(table(spark, rows)).collect()), key=str)
    one = [(0, 8, 1)]
    assert got == sorted([(1, None, []), (2, "", []), (3, "", []), (4, "go", one), (4, "go", one), (4, "other text", []),
                          (0, "go", one), (5, "é é", [(0, 6, 1)])], key=str)
    assert collapse_runs(table(spark, rows).limit(0)).count() == 0


def test_short_texts_stay_where_they_are_read(spark):
    rows = [(60 - i, f"word{i} " + "go on " * (i % 9)) for i in range(60)]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = collapse_runs(table(spark, rows)).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert [(r.doc_id, r.text) for r in got] == [(i, collapsed(text.split(), all_runs(text.split()))) for i, text in rows]


def test_a_very_long_text_takes_little_time():
    words = np.random.default_rng(3).integers(0, 1 << 62, 300_000).astype(np.uint64)
    words[100_000:] = np.tile(words[:50_000], 4)
    period, first, last = equal_stretches(words, len(words))
    assert (period.tolist(), first.tolist(), last.tolist()) == ([50_000], [100_000], [250_000])
