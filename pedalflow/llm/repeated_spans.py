"""Removing passages that repeat, as runs of consecutive sentences or parts of sentences.

Sentences of more than ``LONG`` words are split further, at places that the words
around them decide alone, so a passage is split alike wherever it stands. From
each part on, the shortest run of at least ``MIN_PARTS`` parts and ``MIN_PART_WORDS``
words is hashed, or, if it is shorter, that of at least ``MIN_SENTENCES`` whole
sentences and ``MIN_WORDS`` words. Any 50 words in a row hold such a run. Of each
hash that occurs more than once over all documents the first occurrence stays, by
doc_id and then position, and what any later occurrence covers is cut out.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .hashing import mix
from .shared import written

MIN_SENTENCES, MIN_WORDS = 2, 10
MIN_PARTS, MIN_PART_WORDS = 2, 15
#: Longer sentences are split before the word with the least checksum of any ``NEAR`` words in a row.
LONG, NEAR = 11, 7
#: Runs of a block of documents that are compared before any are shuffled.
BLOCK = 1_000_000
#: A sentence ends with its mark, closing signs and the white space after them, or with a line.
_END = re.compile(r"[.!?][^\w\s]*\s+|\n\s*")
_TOKEN = re.compile(r"\S+")
_FACTOR = 0x9E3779B97F4A7C15
_WORD = (1 << 64) - 1


def sentences(text: str) -> list[str]:
    """The sentences of a text with the white space after them; joined they give the text."""
    cuts = [0, *(m.end() for m in _END.finditer(text)), len(text)]
    return [text[a:b] for a, b in zip(cuts, cuts[1:]) if a < b]


def split_sentence(sentence: str) -> list[str]:
    """The parts of a sentence; joined they give the sentence."""
    words = list(_TOKEN.finditer(sentence))
    if len(words) <= LONG:
        return [sentence]
    sums = [zlib.crc32(word[0].lower().encode("utf-8", "replace")) for word in words]
    least, chosen = 0, set()
    for last, value in enumerate(sums):
        if value <= sums[least]:
            least = last
        elif last - least >= NEAR:
            least = min(range(last, last - NEAR, -1), key=sums.__getitem__)
        if last >= NEAR - 1:
            chosen.add(least)
    cuts = [0, *(words[i].start() for i in sorted(chosen - {0})), len(sentence)]
    return [sentence[a:b] for a, b in zip(cuts, cuts[1:])]


def text_parts(text: str) -> tuple[list[str], np.ndarray]:
    """The parts of all sentences of a text, and where each sentence starts among them, with their number at the end."""
    split = [split_sentence(sentence) for sentence in sentences(text)]
    return [part for parts in split for part in parts], np.cumsum([0, *map(len, split)])


def part_runs(parts: list[str], starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(first, end, hash)`` of the shortest long enough run from each part on, ignoring case and spacing.

    Near the end of a text no run is long enough; those parts have none.
    """
    words, hashes = [0], []
    for part in parts:
        found = part.lower().split()
        words.append(words[-1] + len(found))
        digest = hashlib.blake2b(" ".join(found).encode("utf-8", "replace"), digest_size=8).digest()
        hashes.append(int.from_bytes(digest, "little"))
    total = np.array(words)
    first = np.arange(len(parts))
    end = np.maximum(np.searchsorted(total, total[:-1] + MIN_PART_WORDS), first + MIN_PARTS)
    whole = np.maximum(np.searchsorted(total[starts], total[starts[:-1]] + MIN_WORDS), np.arange(len(starts) - 1) + MIN_SENTENCES)
    begin, whole = starts[:-1][whole < len(starts)], whole[whole < len(starts)]
    end[begin] = np.minimum(end[begin], starts[whole])
    first, end = first[end <= len(parts)], end[end <= len(parts)]
    up, down, factor = [1], [1], pow(_FACTOR, -1, 1 << 64)
    for _ in parts:
        up.append(up[-1] * _FACTOR & _WORD)
        down.append(down[-1] * factor & _WORD)
    sums = np.concatenate([np.zeros(1, np.uint64),
                           np.cumsum(np.array(hashes, np.uint64) * np.array(up[:len(parts)], np.uint64))])
    values = (sums[end] - sums[first]) * np.array(down, np.uint64)[first]
    return first, end, mix(values ^ (end - first).astype(np.uint64)).view(np.int64)


def remove_repeated_spans(documents: DataFrame, block: int = BLOCK) -> DataFrame:
    """``documents (doc_id, text, ...)`` without repeated passages, and ``removed_sentences``, how many went in whole or in part.

    All rows and columns stay. A text that only repeats others becomes empty;
    one without repeats stays as it is. Null and empty texts stay too, as do
    rows without a doc_id, which are compared with nothing. Rows that repeat a
    doc_id with the same text count as one document. A column called
    ``removed_sentences`` is replaced. ``block`` is how many runs are compared at
    once before any are shuffled, which changes nothing in the result.
    """
    runs = written(_runs(documents.where("doc_id is not null and text is not null").select("doc_id", "text")), "runs")
    sifted = runs.mapInArrow(partial(_sift, block), "doc_id long, place int, hash long, later boolean")
    # Of any hash, each block of documents sends one place, however often it has it.
    rank = F.rank().over(Window.partitionBy("hash").orderBy("doc_id", "place"))
    firsts = sifted.where("not later").drop("later").withColumn("_rank", rank).where("_rank > 1").drop("_rank")
    later = (firsts.union(sifted.where("later").drop("later")).groupBy("doc_id")
             .agg(F.collect_set(F.struct("place", "hash")).alias("_later")))

    @F.pandas_udf("text string, removed_sentences int")
    def cut(text: pd.Series, places: pd.Series, hashes: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_cut(*row) for row in zip(text, places, hashes)], columns=["text", "removed_sentences"])

    columns = [c for c in documents.columns if c != "removed_sentences"]
    marked = documents.select(*columns).join(later, "doc_id", "left")
    # Texts without repeats stay where they are; only a null goes to Python in their place.
    touched = F.col("_later").isNotNull()
    marked = marked.withColumn("_cut", cut(F.when(touched, F.col("text")), "_later.place", "_later.hash"))
    return marked.select(*(F.when(touched, F.col("_cut.text")).otherwise(F.col("text")).alias("text") if c == "text" else F.col(c)
                           for c in columns),
                         F.col("_cut.removed_sentences").alias("removed_sentences"))


def _runs(documents: DataFrame) -> DataFrame:
    """The run hashes of each text in order of their first parts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [part_runs(*text_parts(text))[2] for text in batch["text"].to_pylist()]
            offsets = np.concatenate([[0], np.cumsum([len(f) for f in found])]).astype(np.int32)
            flat = np.concatenate([*found, np.zeros(0, np.int64)])
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"],
                                              "hashes": pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, hashes array<long>")


def _sift(block: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first place of each hash in a block of documents, and the ``later`` ones, which repeat it for certain."""
    held, size = [], 0
    for batch in batches:
        for start in range(0, len(batch), 100):
            held.append(batch.slice(start, 100))
            size += len(held[-1]["hashes"].flatten())
            if size > block:
                yield from _sifted(held)
                held, size = [], 0
    if size:
        yield from _sifted(held)


def _sifted(rows: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    lengths = np.concatenate([row["hashes"].value_lengths().to_numpy() for row in rows])
    found = np.concatenate([row["hashes"].flatten().to_numpy() for row in rows])
    doc_id = np.repeat(np.concatenate([row["doc_id"].to_numpy() for row in rows]), lengths)
    place = (np.arange(len(found)) - np.repeat(np.cumsum(lengths) - lengths, lengths)).astype(np.int32)
    order = np.lexsort((place, doc_id, found))
    found, doc_id, place = found[order], doc_id[order], place[order]
    first = np.ones(len(found), dtype=bool)
    first[1:] = found[1:] != found[:-1]
    begin = np.flatnonzero(first)[np.cumsum(first) - 1]
    later = (doc_id != doc_id[begin]) | (place != place[begin])
    kept = np.flatnonzero(first | later)
    for start in range(0, len(kept), 50_000):
        part = kept[start:start + 50_000]
        yield pa.RecordBatch.from_pydict({"doc_id": doc_id[part], "place": place[part], "hash": found[part], "later": later[part]})


def _cut(text: str | None, later_place: np.ndarray, later_hash: np.ndarray) -> tuple[str | None, int]:
    if text is None:
        return None, 0
    parts, starts = text_parts(text)
    first, end, found = part_runs(parts, starts)
    later = set(zip(later_place.tolist(), later_hash.tolist()))
    gone = np.zeros(len(parts), dtype=bool)
    for place, (a, b, value) in enumerate(zip(first.tolist(), end.tolist(), found.tolist())):
        if (place, value) in later:
            gone[a:b] = True
    touched = np.unique(np.searchsorted(starts, np.flatnonzero(gone), side="right"))
    return "".join(part for part, out in zip(parts, gone.tolist()) if not out), len(touched)
