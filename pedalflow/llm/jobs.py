"""The operators applied to whole tables: each job takes (spark, tables_folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import bpe, languages, near_texts, near_vectors, nearest, packing, page_text, repeated_spans, shards, surrogates, url_rules

#: Hosts and paths that the page filter judges.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding among those of its label at cosine 0.98 or more."""
    return near_vectors.near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Component and kept mark of every document whose text shares 85 % of its five-word runs with others."""
    return near_texts.near_duplicate_texts(read_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has already."""
    return repeated_spans.remove_repeated_spans(read_table(spark, folder, "documents"))


def documents_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with surrogates in place of personal data."""
    return surrogates.replace_personal_data(read_table(spark, folder, "documents"), surrogates.session_key(spark))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A place for every document in 24 shards of equal row counts, equal texts together where they fit."""
    placed = shards.even_shards(read_table(spark, folder, "documents"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    return bpe.round_trip_digests(read_table(spark, folder, "documents"), bpe.tokenizer_definition())


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in token sequences of 1,024 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), bpe.tokenizer_definition())


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of each one whose vec_id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of them; the rest is marked held out."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    dictionaries = languages.fit_dictionaries(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), languages.identify(F.col("text"), dictionaries).alias("l"))
    return found.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), F.col("l.score").alias("score"),
                        F.col("l.rejected").alias("rejected"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is blocked or allowed, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_rules.judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), rules)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    found = page_text.extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
