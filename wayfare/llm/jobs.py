"""Corpus jobs: each takes a Spark session and the folder holding the tables
``documents``, ``benchmark``, ``pages``, ``embeddings`` and ``conversations``
(Parquet), and returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm import language
from wayfare.llm.collocations import collocations
from wayfare.llm.decontaminate import with_contamination
from wayfare.llm.neighbours import nearest_neighbours
from wayfare.llm.pieces import Pieces, decode, encode
from wayfare.llm.prefix_encoding import decoded, encoded
from wayfare.llm.repeats import without_repeats
from wayfare.llm.session import for_texts
from wayfare.llm.simhash import near_duplicates
from wayfare.llm.templates import host_of, main_text
from wayfare.llm.token_counts import token_count
from wayfare.llm.token_files import read_token_files, write_token_files
from wayfare.llm.tokenizer import read_spec
from wayfare.sources.store import new_folder

VOCABULARY = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return for_texts(spark).read.parquet(f"{data_dir}/{name}.parquet")


def token_counts(spark: SparkSession, data_dir: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), read_spec(VOCABULARY)).alias("n_tokens"))
    return docs.withColumn("over_limit", F.col("n_tokens") > limit)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to indexed binary files and describe them as read back."""
    folder = new_folder(spark, "token-files")
    manifest = write_token_files(_table(spark, data_dir, "documents"), folder, read_spec(VOCABULARY), end_id=1)
    return read_token_files(manifest, folder).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language."""
    found = collocations(_table(spark, data_dir, "documents"))
    return found.withColumn("rank", F.col("rank").cast("long"))


def prefix_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    spec = read_spec(VOCABULARY)
    docs = _table(spark, data_dir, "documents").select("doc_id", encoded(F.col("text"), spec).alias("ids"))
    docs = docs.select("doc_id", "ids", decoded(F.col("ids"), spec).alias("decoded"))
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 13 words that earlier documents have."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    one_space = F.trim(F.regexp_replace(F.coalesce("kept", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(one_space, 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which of its items."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return with_contamination(docs, _table(spark, data_dir, "benchmark")).select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), "contaminated")


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash and the smallest document that it is linked to by near fingerprints."""
    return near_duplicates(_table(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as piece ids, and whether decoding them gives its text back."""
    pieces = Pieces.read(PIECES)
    docs = encode(_table(spark, data_dir, "documents").select("doc_id", "text"), pieces)
    return docs.select("doc_id", F.size("ids").alias("n_pieces"), "ids",
                       (decode(F.col("ids"), pieces) == F.coalesce("text", F.lit(""))).alias("restored"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, among all others."""
    return nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, from its text, declared language and source; null if undetermined."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    model = language.fit(docs, F.col("text"), F.col("lang"))
    found = language.with_language(docs, model, F.col("text"), F.col("lang"), F.col("source"))
    return found.select("doc_id", F.nullif("language", F.lit(language.UNKNOWN)).alias("language"), "confidence",
                        (F.col("language") != language.UNKNOWN).alias("accepted"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page, from its text, markup, address suffix and host; null if undetermined."""
    pages = main_text(_table(spark, data_dir, "pages"))
    declared = F.regexp_extract("html", r"(?i)<html[^>]*\slang=[\"']?([a-z]+)", 1)
    pages = pages.select("page_id", "text", host_of(F.col("url")).alias("host"), declared.alias("declared"))
    model = language.fit(pages, F.col("text"), F.col("declared"))
    found = language.with_language(pages, model, F.col("text"), F.col("declared"), F.col("host"))
    return found.select("page_id", "host", "declared", F.nullif("language", F.lit(language.UNKNOWN)).alias("language"), "confidence")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = main_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
