"""Repairing conversations whose turns are missing, repeated, cut off or out of turn.

A whole conversation has an optional system turn and then pairs of a user and an
assistant turn, or no turns at all. Turns may be kept, given the other role, deleted
or inserted, each at a cost, and the cheapest way is a shortest path through a
lattice: a node is the number of turns dealt with and the role that came last.

The path is found by auction. Every node has a price that never exceeds its
distance to the end. A path grows along an arc whose cost makes up the difference
of two prices; where no arc does, the last node's price rises and the path steps
back. In the end the arcs that match their prices hold all the cheapest ways.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEEP, RENAME, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, RENAME: 3, DELETE: 4, INSERT: 3}
#: What a turn costs that stays although its text breaks off.
CUT_OFF = 3
WHITE = " \t\n\x0b\f\r"

#: The last role so far: none, system, user or assistant. A conversation may end after none or an assistant.
_NONE, _SYSTEM, _USER, _ASSISTANT = range(4)
_ENDS = (_NONE, _ASSISTANT)
#: The turn that must follow each of them; only at the start may a system turn come instead.
_NEXT = [(_USER, "user"), (_USER, "user"), (_ASSISTANT, "assistant"), (_USER, "user")]
#: Turns whose part of the lattice is priced together.
_BLOCK = 32
#: A turn's code is its role's first letter, in upper case if its text breaks off, or this if it must go.
_GONE = "x"


def _arcs(codes: str, node: int) -> Iterator[tuple[str, int, int]]:
    """``(edit, cost, node reached)`` of each way on from a node; an empty edit ends the conversation."""
    done, last = divmod(node, 4)
    after = _NEXT[last][0]
    yield INSERT, COSTS[INSERT], 4 * done + after
    if done == len(codes):
        if last in _ENDS:
            yield "", 0, 4 * done + 4
        return
    yield DELETE, COSTS[DELETE], node + 4
    code = codes[done]
    if code == _GONE:
        return
    extra = CUT_OFF if code.isupper() else 0
    yield RENAME, COSTS[RENAME] + extra, 4 * done + 4 + after
    if code.lower() == _NEXT[last][1][0]:
        yield KEEP, COSTS[KEEP] + extra, 4 * done + 4 + after
    elif code.lower() == "s" and last == _NONE:
        yield KEEP, COSTS[KEEP] + extra, 4 * done + 4 + _SYSTEM


def _prices(codes: str) -> list[int]:
    """Prices of all nodes and of the end; that of the start is the least cost.

    Blocks of turns are priced from the last to the first, so a path only has to
    reach the block after its own, whose first prices are final already.
    """
    nodes = 4 * len(codes) + 4
    prices = [0] * (nodes + 1)
    for first in range(len(codes) // _BLOCK * _BLOCK * 4, -1, -4 * _BLOCK):
        beyond = min(first + 4 * _BLOCK, nodes)
        prices[first:beyond] = [min(prices[beyond:beyond + 4])] * (beyond - first)
        for start in range(first, first + 4):
            path = [start]
            while path[-1] < beyond:
                here = path[-1]
                best, reached = min((cost + prices[to], to) for _, cost, to in _arcs(codes, here))
                if prices[here] == best:
                    path.append(reached)
                else:
                    prices[here] = best
                    if len(path) > 1:
                        path.pop()
    return prices


def cheapest_edits(codes: str) -> tuple[str, int]:
    """The letters of the cheapest edits, of equally cheap ones the first in ASCII order, and their cost."""
    prices = _prices(codes)
    end = len(prices) - 1
    # A matching arc may lead to a node that is priced too low to reach the end at its price.
    reaches = [False] * end + [True]
    tight: dict[int, list[tuple[str, int]]] = {}
    for done in range(len(codes), -1, -1):
        for node in sorted(range(4 * done, 4 * done + 4), key=prices.__getitem__):
            tight[node] = [(edit, to) for edit, cost, to in _arcs(codes, node) if prices[node] == cost + prices[to] and reaches[to]]
            reaches[node] = bool(tight[node])
    edits, node = [], 0
    while node != end:
        edit, node = min(tight[node])
        edits.append(edit)
    return "".join(edits), prices[0]


_remembered = lru_cache(maxsize=50_000)(cheapest_edits)


def _ordered(turns: DataFrame, *first: str) -> DataFrame:
    """All turns of a conversation in one task, in order; none of them is gathered in memory."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *first, F.asc_nulls_first("turn"), "role", "_text_hash")


def _text_hash() -> Column:
    return F.unhex(F.md5("text")).alias("_text_hash")


def find_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``turns (conv_id, turn, role, text)``, and its cheapest repair.

    Returns ``conv_id``, ``gaps`` (turn numbers left out), ``blank``, ``duplicate``
    and ``truncated`` (turns by their first fault), ``illegal`` (neighbours whose
    roles can't follow each other), ``cost`` and ``audit``, the letters of the edits.

    Turns come in the order of their number, those without one first; equal
    numbers in the order of role and a hash of the text. A null role is unknown
    and has to change; a null text is blank. Repeated rows are duplicates. Turns
    without a conv_id count as one conversation. Other columns don't matter.
    """
    body = F.rtrim("text", F.lit(WHITE))
    fault = F.when(F.coalesce(body, F.lit("")) == "", "b").when(~F.right(body, F.lit(1)).isin(".", "!", "?"), "t").otherwise("")
    seen = turns.select("conv_id", F.col("turn").cast("long"), "role", _text_hash(), fault.alias("fault"))
    conv_id = turns.schema["conv_id"].dataType.simpleString()
    return _ordered(seen).mapInArrow(_examine, f"conv_id {conv_id}, gaps long, blank long, duplicate long, truncated long, "
                                               "illegal long, cost long, audit string")


class _Conversation:
    """What is known of a conversation after some of its turns; a few bytes for each of them."""

    def __init__(self, conv_id: object) -> None:
        self.conv_id, self.first, self.last, self.numbers = conv_id, None, None, 0
        self.counts, self.illegal, self.initial = {"b": 0, "d": 0, "t": 0}, 0, None
        self.known: set[tuple] = set()
        self.codes: list[str] = []

    def add(self, turn: int | None, role: str | None, text: bytes | None, fault: str) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1
        if fault != "b" and (role, text) in self.known:
            fault = "d"
        self.known.add((role, text))
        if fault:
            self.counts[fault] += 1
        initial = (role or " ")[0]
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = initial
        code = initial if initial in "sua" else "o"
        self.codes.append(_GONE if fault in ("b", "d") else code.upper() if fault else code)

    def result(self) -> tuple:
        codes = "".join(self.codes)
        audit, cost = (_remembered if len(codes) <= 64 else cheapest_edits)(codes)
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        return self.conv_id, gaps, *self.counts.values(), self.illegal, cost, audit


def _examine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    current, id_type = None, None
    for batch in batches:
        id_type, done = batch.schema.field("conv_id").type, []
        for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
            if current is None or conv_id != current.conv_id:
                if current is not None:
                    done.append(current.result())
                current = _Conversation(conv_id)
            current.add(*turn)
        if done:
            yield _batch(done, names, id_type)
    if current is not None:
        yield _batch([current.result()], names, id_type)


def _batch(rows: list[tuple], names: list[str], id_type: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows))
    return pa.RecordBatch.from_arrays([pa.array(columns[0], id_type), *map(pa.array, columns[1:])], names)


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns after the edits in ``repairs (conv_id, audit)``: ``conv_id, place, role, text``.

    ``place`` counts from 0. Inserted turns have an empty text. The turns of a
    conversation follow each other in one partition, in order, so a consumer can
    read them as a stream.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long"), "role", "text", _text_hash(), F.lit(None).cast("string").alias("audit"))
    plans = repairs.select("conv_id", "audit")
    conv_id = turns.schema["conv_id"].dataType.simpleString()
    # A conversation's edits sort before its turns.
    both = rows.withColumn("_row", F.lit(1)).unionByName(plans.withColumn("_row", F.lit(0)), allowMissingColumns=True)
    ordered = _ordered(both, "_row").select("conv_id", "audit", "role", "text")
    return ordered.mapInArrow(_apply, f"conv_id {conv_id}, place long, role string, text string")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv_id, audit, at, last, place = None, "", 0, _NONE, 0
    for batch in batches:
        out = []

        def insert_turns() -> None:
            nonlocal at, last, place
            while at < len(audit) and audit[at] == INSERT:
                last, role = _NEXT[last]
                out.append((conv_id, place, role, ""))
                at, place = at + 1, place + 1

        for row_id, plan, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if plan is not None:
                conv_id, audit, at, last, place = row_id, plan, 0, _NONE, 0
                insert_turns()
                continue
            edit = audit[at]
            at += 1
            if edit != DELETE:
                if edit == KEEP and role[0] == "s":
                    last = _SYSTEM
                else:
                    last, new = _NEXT[last]
                    role = new if edit == RENAME else role
                out.append((conv_id, place, role, text))
                place += 1
            insert_turns()
        if out:
            yield _batch(out, ["conv_id", "place", "role", "text"], batch.schema.field("conv_id").type)
