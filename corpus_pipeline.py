"""Cleans a corpus in stages, each a whole pass over what the one before kept.

``run`` takes the folder of the tables ``documents`` and ``benchmark`` and returns
the cleaned documents with their piece ids. Between stages the documents are stored
as Parquet in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm import language
from wayfare.llm.decontaminate import with_contamination
from wayfare.llm.pieces import Pieces, encode
from wayfare.llm.repeats import without_repeats
from wayfare.llm.session import for_texts
from wayfare.llm.simhash import without_near_duplicates
from wayfare.sources.store import new_folder


def _set_apart(docs: DataFrame) -> DataFrame:
    """``docs`` with ``doc_`` before all names, so that none is that of an operator's result."""
    return docs.toDF(*(f"doc_{c}" for c in docs.columns))


def _documents(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` in ``rows`` that :func:`_set_apart` renamed, with those ``changed`` replaced."""
    return rows.select(*(changed.get(c, F.col(f"doc_{c}")).alias(c) for c in docs.columns))


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Set each document's language; drop those in no recognisable language."""
    for_texts(spark)
    model = language.fit(docs, F.col("text"), F.col("lang"))
    found = language.with_language(_set_apart(docs), model, F.col("doc_text"), F.col("doc_lang"), F.col("doc_source"))
    return _documents(found.where(F.col("language") != language.UNKNOWN), docs, lang=F.col("language"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates, and those without an id."""
    for_texts(spark)
    return without_near_duplicates(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that earlier documents have; drop documents of which nothing is left."""
    for_texts(spark)
    cut = without_repeats(_set_apart(docs), key="doc_doc_id", text="doc_text").where("n_removed = 0 or kept != ''")
    return _documents(cut, docs, text=F.col("kept"), n_chars=F.length("kept").cast("long"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share too much with the benchmark."""
    for_texts(spark)
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _documents(with_contamination(_set_apart(docs), items, text="doc_text").where("not contaminated"), docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the piece ids of each text."""
    for_texts(spark)
    return encode(docs, Pieces.read("piece_bpe_32k.model"))


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("benchmark decontamination", drop_benchmark_passages),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``data_dir``."""
    folder = new_folder(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
