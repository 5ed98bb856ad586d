"""Stretches of text that repeat the same words over and over.

A run is a stretch of words that equal those one period later, at least four
periods long, which no neighbouring word extends. Periods are searched by octave,
from each power of two up to the next. For an octave that starts at S, a text is laid
out in cells of S words. Any run of the octave holds whole cells that equal the
words one period later, so only those are looked up, by hashes of S words from each
place on. Where such cells end, the longest common stretches in both directions
give the run's exact bounds.

Texts are searched and shortened where they are read, unless they have more than
``TILE`` words. Those are cut into overlapping tiles, longer ones for longer
periods, which are spread over all tasks. What each tile finds of a run is put
together by document and period.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .hashing import mix, word_hashes
from .shared import written

#: A run has at least so many words and so many periods.
MIN_WORDS, MIN_PERIODS = 6, 4
#: Words of the tiles for short periods; a longer text is cut into several.
TILE = 1 << 16
#: Words of short texts that are searched together, and rows that are held as text at once.
_CHUNK, _ROWS = 1 << 17, 500
#: A tile is at least so many times as long as the octave's first period.
_ROOM = 16
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_WHITE = r"[\x20\x09-\x0D]+"

_KEY = "doc_id {id}, _text long"
_RUNS = "array<struct<start: long, length: long, period: long>>"


def equal_stretches(words: np.ndarray, longest: int, octaves: tuple[int, int] = (1, 1 << 62),
                    cut: tuple[bool, bool] = (False, False)) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(period, first, last)`` of the stretches that equal the words one period later.

    ``longest`` bounds the runs' length and ``octaves`` the first periods of the
    octaves to search. Stretches too short for a run are left out, unless they
    touch an end where the words are ``cut`` from a longer text. Of several
    periods of one run only the smallest is sure to be found.
    """
    kept: list[tuple[int, np.ndarray]] = []  # hashes of 1, 16, 256 ... words
    hashes, size, found = words, 1, [np.zeros((3, 0), np.int64)]
    while MIN_PERIODS * size <= longest and size < octaves[1]:
        if size >= octaves[0]:
            found.append(_in_octave(words, hashes, size, kept, cut))
        if size.bit_length() % 4 == 1:
            kept.append((size, hashes))
        hashes = mix(hashes[:-size] * _FACTOR + hashes[size:])
        size *= 2
    period, first, last = np.concatenate(found, axis=1)
    # A run of period 3 has periods 6, 9 and so on, too; they share its bounds.
    order = np.lexsort((period, last + period, first))
    period, first, last = period[order], first[order], last[order]
    again = np.zeros(len(period), dtype=bool)
    again[1:] = (first[1:] == first[:-1]) & ((last + period)[1:] == (last + period)[:-1]) & (last[1:] - first[1:] >= period[1:])
    return period[~again], first[~again], last[~again]


def _in_octave(words: np.ndarray, hashes: np.ndarray, size: int, kept: list[tuple[int, np.ndarray]],
               cut: tuple[bool, bool]) -> np.ndarray:
    cells = len(words) // size
    later = np.zeros(cells * size, dtype=np.uint64)
    later[:max(0, len(hashes) - size)] = hashes[size:]
    cell, shift = np.nonzero(hashes[::size][:cells, None] == later.reshape(cells, size))
    order = np.lexsort((cell, shift))
    cell, shift = cell[order], shift[order]
    begins = np.ones(len(cell), dtype=bool)
    begins[1:] = (shift[1:] != shift[:-1]) | (cell[1:] != cell[:-1] + 1)
    ends = np.roll(begins, -1)
    period, first, last = shift[begins] + size, cell[begins] * size, (cell[ends] + 1) * size
    above = size
    for step, known in reversed(kept):  # the common stretch before the first cell and after the last
        for _ in range(above // step - 1):
            at = np.where(last + period + step <= len(words), last, -period - 1)
            more = (at >= 0) & (known[np.maximum(at, 0)] == known[np.maximum(at + period, 0)])
            before = np.maximum(first - step, 0)
            less = (first >= step) & (known[before] == known[before + period])
            if not (more.any() or less.any()):
                break
            last, first = last + step * more, first - step * less
        above = step
    long = last - first + period >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
    edge = (cut[0] & (first == 0)) | (cut[1] & (last + period == len(words)))
    return np.stack([period, first, last])[:, long | edge]


def _tiles(words: int, length: int) -> Iterator[tuple[int, int, tuple[int, int]]]:
    """``(first, last, octaves)`` of each tile of a text; neighbours share half their words."""
    low = 1
    while length < words:
        for first in range(0, words - length // 2, length // 2):
            yield first, min(first + length, words), (low, 2 * length // _ROOM)
        low, length = 2 * length // _ROOM, 2 * length
    yield 0, words, (low, 1 << 62)


def _collapse_texts(texts: pa.Array) -> pa.Array:
    """The ``runs`` of each text that needs no tiles and the text without their repeats; null if it has no runs."""
    found, lengths = [], []
    for at in range(0, len(texts), _ROWS):
        held, size = [], 0
        part = texts.slice(at, _ROWS).to_pylist()
        for row, words in enumerate(word_hashes(part, fold=False)):
            held.append(words)
            size += len(words) + 1
            if size > _CHUNK or row == len(part) - 1:
                first = row + 1 - len(held)
                for text, runs in zip(part[first:row + 1], _runs_of(held)):
                    lengths.append(len(runs[0]))
                    found.append((_collapsed(text, *runs) if len(runs[0]) else None, *runs))
                held, size = [], 0
    new = pa.array([text for text, *_ in found], pa.string())
    ends = pa.array(np.cumsum([0, *lengths]), pa.int32())
    start, length, period = (np.concatenate([np.zeros(0, np.int64), *(runs[i] for runs in found)]) for i in (1, 2, 3))
    runs = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([start, length, period], ["start", "length", "period"]))
    return pa.StructArray.from_arrays([new, runs], ["text", "runs"], mask=pa.array(np.array(lengths, np.int64) == 0))


def _runs_of(texts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(start, length, period)`` of the runs of each text, by start and then period."""
    # A word of its own after each text keeps runs from going on in the next.
    ends = mix(np.arange(1, len(texts) + 1, dtype=np.uint64) * _FACTOR)
    joined = np.concatenate([part for text, end in zip(texts, ends) for part in (text, [end])]).astype(np.uint64)
    period, first, last = equal_stretches(joined, max(map(len, texts)))
    length = last - first + period
    order = np.lexsort((period, length, first))
    period, first, length = period[order], first[order], length[order]
    smallest = np.ones(len(period), dtype=bool)
    smallest[1:] = (first[1:] != first[:-1]) | (length[1:] != length[:-1])
    period, first, length = period[smallest], first[smallest], length[smallest]
    order = np.lexsort((period, first))
    period, first, length = period[order], first[order], length[order]
    starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    cuts = np.searchsorted(first, starts)
    for start, a, b in zip(starts, cuts, cuts[1:]):
        yield first[a:b] - start, length[a:b], period[a:b]


def _fragments(rows: pa.RecordBatch, period: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"doc_id": rows["doc_id"], "_text": rows["_text"], "period": period, "first": first, "last": last})


def _cut_into_tiles(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, words in enumerate(word_hashes(batch["text"].to_pylist(), fold=False)):
            for first, last, octaves in _tiles(len(words), length):
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(row, 1), "_text": batch["_text"].slice(row, 1), "first": [first], "total": [len(words)],
                    "low": [octaves[0]], "high": [octaves[1]], "words": pa.array([words[first:last].tobytes()], pa.binary())})


def _search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            tile = batch.slice(row, 1)
            start, total, low, high, packed = (tile[c][0].as_py() for c in ("first", "total", "low", "high", "words"))
            words = np.frombuffer(packed, dtype=np.uint64)
            period, first, last = equal_stretches(words, len(words), (low, high), (start > 0, start + len(words) < total))
            yield _fragments(tile.take(pa.array(np.zeros(len(period), np.int64))), period, first + start, last + start)


def _runs_by_tiles(documents: DataFrame, tile: int) -> DataFrame:
    """``(doc_id, _text, runs)`` of each text of ``documents (doc_id, text)`` that has runs.

    ``_text`` is a hash of the text, so rows with one doc_id and different texts
    stay apart. ``runs`` holds ``start``, ``length`` and ``period`` in words,
    ordered by start and then period.
    """
    key = _KEY.format(id=documents.schema["doc_id"].dataType.simpleString())
    texts = documents.select("doc_id", F.xxhash64("text").alias("_text"), "text")
    tiles = texts.mapInArrow(partial(_cut_into_tiles, tile), f"{key}, first long, total long, low long, high long, words binary")
    pieces = tiles.repartition("doc_id", "first", "low").mapInArrow(_search_tiles, f"{key}, period long, first long, last long")

    order = Window.partitionBy("doc_id", "_text", "period").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.withColumn("_new", F.coalesce(F.col("first") > reached, F.lit(True)).cast("int"))
    pieces = pieces.withColumn("_piece", F.sum("_new").over(order))
    whole = pieces.groupBy("doc_id", "_text", "period", "_piece").agg(F.min("first").alias("start"), F.max("last").alias("last"))
    whole = whole.withColumn("length", F.col("last") - F.col("start") + F.col("period"))
    whole = whole.where(F.col("length") >= F.greatest(F.lit(MIN_WORDS), MIN_PERIODS * F.col("period")))
    runs = whole.groupBy("doc_id", "_text", "start", "length").agg(F.min("period").alias("period"))
    runs = runs.groupBy("doc_id", "_text").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))
    return runs.withColumn("runs", F.transform("runs", lambda run: F.struct(*(run[c].alias(c) for c in ("start", "length", "period")))))


def collapse_runs(documents: DataFrame, tile: int = TILE) -> DataFrame:
    """``documents (doc_id, text, ...)`` with only the first period of each run in ``text``, and the ``runs`` found.

    All rows and other columns stay; a column called ``runs`` is replaced. Every
    text gets single spaces between its words. A null text stays null and an
    empty one empty, both without runs. Rows without a doc_id and repeated rows
    are treated like any other. Words are equal if all their characters are.
    Texts of more than ``tile`` words are cut into tiles, which changes nothing in the result.
    """
    columns = [c for c in documents.columns if c != "runs"]
    # A text has at most half as many words as characters.
    tiled = F.coalesce(F.length("text") >= 2 * tile, F.lit(False))

    @F.arrow_udf(f"text string, runs {_RUNS}")
    def collapse_here(text: pa.Array) -> pa.Array:
        return _collapse_texts(text)

    @F.pandas_udf("string")
    def collapse(text: pd.Series, start: pd.Series, length: pd.Series, period: pd.Series) -> pd.Series:
        return pd.Series([_collapsed(*row) for row in zip(text, start, length, period)], dtype=object)

    short = documents.where(~tiled).select(*columns, collapse_here("text").alias("_new"))
    short = short.select(*columns, F.col("_new.text").alias("_cut"), F.col("_new.runs").alias("runs"))

    long = documents.where(tiled).select(*columns, F.xxhash64("text").alias("_text"))
    found = written(_runs_by_tiles(long.select("doc_id", "text"), tile), "runs").withColumnsRenamed({"doc_id": "_id", "_text": "_hash"})
    same = long["doc_id"].eqNullSafe(found["_id"]) & (long["_text"] == found["_hash"])
    long = long.join(found, same, "left")
    # Only texts with runs go to Python.
    cut = collapse(F.when(F.col("runs").isNotNull(), F.col("text")), "runs.start", "runs.length", "runs.period")
    marked = short.union(long.select(*columns, cut.alias("_cut"), "runs"))
    text = F.when(F.col("runs").isNotNull(), F.col("_cut")).otherwise(F.trim(F.regexp_replace("text", _WHITE, " ")))
    return marked.select(*(text.alias(c) if c == "text" else F.col(c) for c in columns), F.coalesce("runs", F.array().cast(_RUNS)).alias("runs"))


def _collapsed(text: str | None, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> str | None:
    if text is None:
        return None
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    return " ".join(word for word, dropped in zip(words, np.cumsum(change).tolist()) if not dropped)
