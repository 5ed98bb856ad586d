"""Packing documents into token sequences of a fixed size by bin completion.

Only lengths matter for the plan, and there are no more of them than a sequence
has tokens, so the plan is made from the counts of each length, however many
documents there are. Each step takes the largest document left and tries the
fillings of the room beside it that no other dominates, those with the least
waste first, each as often as the counts allow and then less often. A branch is
given up as soon as its waste rules out fewer sequences than the best plan has.
The search starts from the best-fit plan and ends when no plan can be better, or
after ``MAX_TRIES`` tries with the best plan found until then. Then documents
take their places by their rank in their length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bpe import text_encoding
from .shared import numbered, written


def token_pieces(documents: DataFrame, definition: str, size: int, end_id: int) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: the token ids of each text and ``end_id``, in pieces.

    A null text counts as empty and gives ``end_id`` alone. Texts longer than
    ``size`` are cut into pieces of that size, of which the first takes what is
    left over. The checksum is that of the ids as little-endian 32-bit numbers.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = text_encoding(definition)
        for batch in batches:
            rows, out = [], []
            for row, text in enumerate(batch["text"].to_pylist()):
                ids = encoding.encode_to_numpy(text or "", allowed_special="all")
                packed = np.append(ids, end_id).astype("<u4")
                first = len(packed) % size or size
                ends = range(first, len(packed) + 1, size)
                for piece, (start, end) in enumerate(zip([0, *ends], ends)):
                    rows.append(row)
                    out.append((piece, start, end - start, zlib.crc32(packed[start:end].tobytes())))
            piece, start, length, crc = np.array(out, dtype=np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"].take(pa.array(rows, pa.int64())), "piece": piece.astype(np.int32),
                "start": start.copy(), "length": length.copy(), "ids_crc32": crc.copy()})

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long"))


#: Steps of the search for a plan, within a filling or from one to the next, before it ends.
MAX_TRIES = 300_000
Plan = list[tuple[int, list[int]]]


def plan_sequences(counts: Mapping[int, int], size: int, tries: int = MAX_TRIES) -> Plan:
    """``(times, lengths)``: fillings that together hold ``counts[length]`` documents of each length.

    They are the fewest possible, unless the search ends after ``tries``.
    """
    left = {length: n for length, n in sorted(counts.items(), reverse=True) if n}
    total, budget = sum(length * n for length, n in left.items()), iter(range(tries))
    best = _best_fit(left, size)
    fewest, seen, path = sum(n for n, _ in best), set(), []
    # Waste that a plan with one sequence less than the best has in all.
    spare, waste = (fewest - 1) * size - total, 0
    branches = [_choices(left, size, spare, budget)] if spare >= 0 else []
    while branches and next(budget, None) is not None:
        if len(path) == len(branches):  # the last choice was tried in full
            times, filling = path.pop()
            waste -= times * (size - sum(filling))
            for length in filling:
                left[length] += times
        choice = next(branches[-1], None) if waste <= spare else None
        if choice is None:
            branches.pop()
            continue
        times, filling = choice
        path.append(choice)
        waste += times * (size - sum(filling))
        for length in filling:
            left[length] -= times
        state = hash(tuple(left.values())), waste
        if waste > spare or state in seen:
            continue
        seen.add(state)
        if any(left.values()):
            branches.append(_choices(left, size, spare - waste, budget))
        else:
            best, fewest = list(path), sum(n for n, _ in path)
            spare = (fewest - 1) * size - total
    return best


def _best_fit(counts: Mapping[int, int], size: int) -> Plan:
    """The largest document that fits, again and again."""
    left, plan = dict(counts), []
    while left:
        filling, room = [], size
        for length, n in left.items():
            taken = min(n, room // length)
            filling += [length] * taken
            room -= taken * length
        used = Counter(filling)
        times = min(left[length] // n for length, n in used.items())
        plan.append((times, filling))
        left = {length: n - times * used[length] for length, n in left.items() if n > times * used[length]}
    return plan


def _choices(left: Mapping[int, int], size: int, spare: int, budget: Iterator[int]) -> Iterator[tuple[int, list[int]]]:
    """Fillings with the largest document left, and how often to use them."""
    now = {length: n for length, n in left.items() if n}
    largest = next(iter(now))
    now[largest] -= 1
    for filling in _fillings(now, size - largest, spare, budget):
        filling = [largest, *filling]
        waste, used = size - sum(filling), Counter(filling)
        times = min((now[length] + (length == largest)) // n for length, n in used.items())
        for t in range(min(times, spare // waste) if waste else times, 0, -1):
            yield t, filling


def _fillings(left: Mapping[int, int], room: int, spare: int, budget: Iterator[int]) -> Iterator[list[int]]:
    """The undominated fillings of ``room`` that waste at most ``spare``, the least waste and the largest documents first.

    A filling is dominated if a document left out can take the place of some of
    its documents that are no longer together, or fits into its waste.
    """
    fitting = [(length, min(n, room // length)) for length, n in left.items() if n and length <= room]
    # Bit s of reach[i] tells whether the documents from the i-th length on can fill exactly s.
    mask, reach = (1 << (room + 1)) - 1, [1]
    for length, n in reversed(fitting):
        sums, step = reach[-1], 1
        while n:
            take = min(step, n)
            sums |= (sums << (take * length)) & mask
            n, step = n - take, step * 2
        reach.append(sums)
    reach.reverse()

    def dominated(filling: list[int], waste: int) -> bool:
        single, several = 0, 1  # sums of one document, and of none or more than one
        for length in filling:
            several |= (several & ~1 | single) << length
            single |= 1 << length
        used = Counter(filling)
        for length, n in left.items():
            if n > used[length] and length <= room:
                low = max(0, length - waste)
                if several >> low & ((1 << (length - low + 1)) - 1) or single >> low & ((1 << (length - low)) - 1):
                    return True
        return False

    for waste in range(min(room, spare) + 1):
        if not reach[0] >> (room - waste) & 1:
            continue
        # Each entry: the next length to decide on, what is still to fill, and the filling so far.
        open_ends = [(0, room - waste, ())]
        while open_ends:
            if next(budget, None) is None:
                return
            at, aim, filling = open_ends.pop()
            if not aim:
                if not dominated(list(filling), waste):
                    yield list(filling)
                continue
            while fitting[at][0] > aim:
                at += 1
            length, n = fitting[at]
            open_ends += [(at + 1, aim - t * length, (*filling, *[length] * t)) for t in range(min(n, aim // length) + 1)
                          if reach[at + 1] >> (aim - t * length) & 1]


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in as few sequences of ``size`` tokens as the plan finds.

    Lengths lie from 1 to ``size``. Sequences are numbered from 0, and the
    pieces of one follow each other from offset 0 without a gap. ``pieces`` is
    read several times and must not change between reads.
    """
    spark = pieces.sparkSession
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    taken, places, sequence = dict.fromkeys(counts, 0), [], 0
    for times, filling in plan_sequences(counts, size):
        offset = 0
        for length in filling:
            places.append((length, taken[length], taken[length] + times, sequence - taken[length], offset))
            taken[length] += times
            offset += length
        sequence += times
    # As many rows as the fillings have places, which the number of lengths bounds.
    plan = spark.createDataFrame(places, "length long, low long, high long, shift long, offset long")
    ranked = numbered(pieces, ["length"], F.lit(0), F.struct("doc_id", "piece"), sum(counts.values()), "_rank")
    here = (F.col("_rank") >= F.col("low")) & (F.col("_rank") < F.col("high"))
    return (ranked.join(F.broadcast(plan.withColumnRenamed("length", "_length")), (F.col("length") == F.col("_length")) & here)
            .withColumn("sequence_id", F.col("_rank") + F.col("shift"))
            .drop("_rank", "_length", "low", "high", "shift"))


def pack_documents(documents: DataFrame, definition: str, size: int = 1024, end_id: int = 2) -> DataFrame:
    """Token pieces of ``documents (doc_id, text)`` with their places in packed sequences."""
    return pack(written(token_pieces(documents, definition, size, end_id), "pieces"), size)
