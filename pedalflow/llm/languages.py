"""Language identification by compression.

A text is compressed once with each language's dictionary, raw sample text of
that language; the language that makes it smallest is the answer. A narrow
margin to the runner-up means that the text resembles none or several of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Dictionaries are made of at most this many texts a language, of this many characters each.
SAMPLE_TEXTS, SAMPLE_CHARS = 400, 1_000
DICTIONARY_BYTES = 131_072
#: Texts are compressed in pieces, so that a long text keeps drawing on the dictionary rather than on itself.
PIECE_BYTES = 4_096
LEVEL = 6
#: Share of the runner-up's size by which the best language has to be smaller.
MIN_MARGIN = 0.01
UNKNOWN = "und"
_NO_LETTER = re.compile(r"[\W\d_]+")


def _letters(text: str) -> str:
    return _NO_LETTER.sub(" ", text.lower()).strip()


def fit_dictionaries(documents: DataFrame) -> dict[str, bytes]:
    """Sample text of each ``lang`` of ``documents (text, lang)``; rows without text or lang are left out, copies count once."""
    order = Window.partitionBy("lang").orderBy("_hash", "text")
    # Each language is thinned out in cells first, so that one task gets a bounded number of its texts.
    cells = Window.partitionBy("lang", F.pmod("_hash", F.lit(16))).orderBy("_hash", "text")
    sample = (documents.where("text is not null and lang is not null")
              .select("lang", F.xxhash64("text").alias("_hash"), F.substring("text", 1, SAMPLE_CHARS).alias("text")).distinct()
              .withColumn("_n", F.row_number().over(cells)).where(F.col("_n") <= SAMPLE_TEXTS)
              .withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= SAMPLE_TEXTS).orderBy("lang", "_n"))
    texts: dict[str, list[str]] = {}
    for row in sample.collect():
        texts.setdefault(row["lang"], []).append(_letters(row["text"]))
    joined = {lang: " ".join(found).encode("utf-8", "ignore")[:DICTIONARY_BYTES] for lang, found in texts.items()}
    return {lang: data for lang, data in joined.items() if len(data) >= 8}


def identify(text: Column, dictionaries: Mapping[str, bytes]) -> Column:
    """A struct for each text: ``lang``, ``score`` and ``rejected``.

    ``score`` from 0 to 1 is the share by which the best language beats the
    runner-up (1 if there is only one language). A null text, and one without
    letters, is ``und`` with score 0. Those, and texts whose score is below
    ``MIN_MARGIN``, are rejected. Whole texts are read.
    """
    known = dict(sorted(dictionaries.items()))

    @F.pandas_udf("lang string, score double, rejected boolean")
    def best(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = {lang: _compressor(data) for lang, data in known.items()}
        for batch in batches:
            yield pd.DataFrame([_best(t, compressors) for t in batch], columns=["lang", "score", "rejected"])

    return best(text)


def _compressor(data: bytes) -> zstandard.ZstdCompressor:
    words = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False, write_dict_id=False)


def _best(text: str | None, compressors: Mapping[str, zstandard.ZstdCompressor]) -> tuple[str, float, bool]:
    letters = _letters(text) if text is not None else ""
    # Signs such as a half pass as parts of words, but are no letters.
    data = letters.encode("utf-8", "ignore") if any(map(str.isalpha, letters)) else b""
    if not data or not compressors:
        return UNKNOWN, 0.0, True
    pieces = [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
    sizes = sorted((sum(len(c.compress(p)) for p in pieces), lang) for lang, c in compressors.items())
    score = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
    return sizes[0][1], score, score < MIN_MARGIN
