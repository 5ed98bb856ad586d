"""Byte-level BPE ids of whole texts through a table of distinct words.

A word here is a stretch between single spaces, with the space before it. The
tokenizer never merges across such a space, so a text's ids are its words' ids
in order. The words of all texts are counted in Spark, and the table of the most
frequent ones, each encoded once, is bounded and sent to every task. There the
ids are joined back by position. Words outside the table are encoded where they
occur, once for each task while its memory for them lasts. Decoding looks each
id up in the table of pieces.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tiktoken import Encoding

#: Words in the table that every task holds, and their greatest length.
TABLE_WORDS, TABLE_CHARS = 100_000, 64
#: Further words that a task remembers before it starts anew.
TASK_WORDS = 400_000
#: Texts whose words are looked up together.
BATCH_TEXTS = 200
TOKENIZER_FILE = "byte_bpe_50k.json"
#: A space between two characters that are no white space, where words part.
_PARTS = re.compile(r"(?<=\S) (?=\S)")
_ODD_SPACE = re.compile(r"\s |^ | \s| $")


def tokenizer_definition(folder: str | None = None) -> str:
    """The content of the tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def words_of(text: str) -> list[str]:
    """The words of a text without the single space between them."""
    return _PARTS.split(text) if _ODD_SPACE.search(text) else text.split(" ")


class WordIds:
    """Packed little-endian 32-bit ids of words with a space before them, each encoded once."""

    def __init__(self, definition: str, table: dict[str, bytes]) -> None:
        self.encoding, self.table, self.known = text_encoding(definition), table, dict(table)

    def encode_words(self, words: list[str]) -> list[bytes]:
        ordinary, special = self.encoding.encode_ordinary, self.encoding.encode
        return [array("I", special(word, allowed_special="all") if "<|" in word else ordinary(word)).tobytes() for word in words]

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Packed ids of whole texts; none for a null or empty one."""
        split = [words_of(text) if text else [] for text in texts]
        if len(self.known) > len(self.table) + TASK_WORDS:
            self.known = dict(self.table)
        known = self.known
        new = list({word for words in split for word in words[1:] if word not in known})
        known.update(zip(new, self.encode_words([" " + word for word in new])))
        first = self.encode_words([words[0] if words else "" for words in split])
        return [start + b"".join([known[word] for word in words[1:]]) for start, words in zip(first, split)]


def word_table(texts: DataFrame, definition: str) -> dict[str, bytes]:
    """The most frequent words of ``texts (text)``, counted over all of them, with their ids."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                if text:
                    seen.update(islice(words_of(text), 1, None))
                if len(seen) > TASK_WORDS:
                    yield counted(seen)
                    seen = Counter()
        yield counted(seen)

    def counted(seen: Counter[str]) -> pa.RecordBatch:
        short = [(w, n) for w, n in seen.items() if len(w) <= TABLE_CHARS]
        return pa.RecordBatch.from_pydict({"word": pa.array([w for w, _ in short], pa.string()),
                                           "n": pa.array([n for _, n in short], pa.int64())})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = WordIds(definition, {})
        for batch in batches:
            found = ids.encode_words([" " + word for word in batch["word"].to_pylist()])
            yield pa.RecordBatch.from_pydict({"word": batch["word"], "ids": pa.array(found, pa.binary())})

    words = texts.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = words.where("n > 1").orderBy(F.desc("n"), "word").limit(TABLE_WORDS).select("word")
    table = top.mapInArrow(encode, "word string, ids binary").toArrow()
    return dict(zip(table["word"].to_pylist(), table["ids"].to_pylist()))


#: How byte-level BPE parts a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def text_encoding(definition: str) -> Encoding:
    """An encoder with the ids of the tokenizer file, several times faster than the library that reads such files."""
    special = {t["content"]: t["id"] for t in json.loads(definition)["added_tokens"]}
    ranks = {piece: i for i, piece in Pieces(definition).pieces.items() if i not in special.values()}
    return Encoding("texts", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


class Pieces:
    """The bytes that each id stands for."""

    def __init__(self, definition: str) -> None:
        model = json.loads(definition)
        # Byte-level vocabularies write each byte as a visible character: printable ones stand for
        # themselves and the others, in order, for the characters from U+0100 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}
        self.pieces = {i: bytes(byte[c] for c in piece) for piece, i in model["model"]["vocab"].items()}
        self.pieces |= {t["id"]: t["content"].encode() for t in model["added_tokens"]}

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that form no character become U+FFFD."""
        return b"".join(map(self.pieces.__getitem__, ids.tolist())).decode("utf-8", "replace")


def encode_texts(documents: DataFrame, definition: str) -> DataFrame:
    """``documents`` with ``ids``, the packed little-endian 32-bit ids of each whole ``text``.

    ``definition`` is the content of a tokenizer file. A null or empty text has
    no ids. Other columns stay as they are; one called ``ids`` is replaced.
    """
    kept = documents.drop("ids")
    schema = T.StructType([*kept.schema.fields, T.StructField("ids", T.BinaryType())])
    return _with_ids(kept, definition, lambda: _append_ids, schema)


def _append_ids(rows: pa.RecordBatch, packed: list[bytes]) -> pa.RecordBatch:
    return rows.append_column("ids", pa.array(packed, pa.binary()))


def _with_ids(documents: DataFrame, definition: str, make: Callable, schema: T.StructType | str) -> DataFrame:
    """Encode ``text`` a few rows at a time; a function that ``make`` gives each task turns rows and ids into the result."""
    table = documents.sparkSession.sparkContext.broadcast(word_table(documents, definition))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, finish = WordIds(definition, table.value), make()
        for batch in batches:
            for start in range(0, len(batch), BATCH_TEXTS):
                rows = batch.slice(start, BATCH_TEXTS)
                yield finish(rows, known.encode(rows["text"].to_pylist()))

    return documents.mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, definition: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text that its packed ``ids`` stand for."""
    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = Pieces(definition)
        for batch in batches:
            yield pd.Series([pieces.decode(np.frombuffer(ids or b"", dtype="<u4")) for ids in batch], dtype=object)

    return encoded.withColumn("decoded", decode("ids"))


def round_trip_digests(documents: DataFrame, definition: str) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)`` of each text, encoded and decoded in one go.

    The digests are those of the ids as decimals joined by commas and of the
    text that the ids stand for. Only they leave the task.
    """
    def digests() -> Callable:
        pieces = Pieces(definition)

        def finish(rows: pa.RecordBatch, packed: list[bytes]) -> pa.RecordBatch:
            found = [_digests(np.frombuffer(ids, dtype="<u4"), pieces) for ids in packed]
            return pa.RecordBatch.from_pydict({
                "doc_id": rows["doc_id"], "n_tokens": pa.array([len(ids) // 4 for ids in packed], pa.int64()),
                "ids_sha256": pa.array([a for a, _ in found], pa.string()), "decoded_sha256": pa.array([b for _, b in found], pa.string())})
        return finish

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return _with_ids(rows, definition, digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _digests(ids: np.ndarray, pieces: Pieces) -> tuple[str, str]:
    decimals = ",".join(map(str, ids.tolist()))
    return hashlib.sha256(decimals.encode()).hexdigest(), hashlib.sha256(pieces.decode(ids).encode()).hexdigest()
