"""The documents table made ready for training a language model, in five stages.

Each stage takes (spark, docs, sf_dir) and works on all rows that the one before
it kept. ``run`` writes each stage's result to the shared work folder and goes on
from there, so a failed stage can start again from its files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.llm import bpe, languages, near_texts, packing, repeated_spans, surrogates
from pedalflow.llm.shared import written
from pedalflow.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text is in one of the languages that the table's labels teach."""
    dictionaries = languages.fit_dictionaries(docs)
    return docs.where(~languages.identify(F.col("text"), dictionaries)["rejected"])


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose texts share 80 % of their five-word runs."""
    copies = near_texts.near_duplicate_texts(docs, percent=80).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that an earlier document has already."""
    return _with_length(repeated_spans.remove_repeated_spans(docs), docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in place of personal data."""
    return _with_length(surrogates.replace_personal_data(docs, surrogates.session_key(spark)), docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its place in training sequences of 1,024 tokens."""
    return packing.pack_documents(docs, bpe.tokenizer_definition())


def _with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(columns)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
