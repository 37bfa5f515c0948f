"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, folder), works on all that the one before it kept, and returns the
documents that it keeps with their columns; the last returns packed pieces of token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantstream.llm.batches import shared_folder
from plantstream.llm.decontaminate import is_contaminated, mark_passages
from plantstream.llm.exact_dedup import mark_copies
from plantstream.llm.language import UNKNOWN, identify_language, learn_languages
from plantstream.llm.packing import pieces_of
from plantstream.llm.simhash import near_duplicates
from plantstream.sources.tables import read_table

#: Stands for all languages where none can be learned, so that only texts without a letter have none.
ANY_LANGUAGE = (("any", b"a"),)


def _whole(docs: DataFrame) -> DataFrame:
    """Each text beside its whole row, so that no column of the row meets one of an operator."""
    return docs.select("text", F.struct("*").alias("row"))


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a language; those without any letter go.

    Where the labels teach no language, all texts with a letter count as one.
    """
    marked = identify_language(_whole(docs), learn_languages(docs) or ANY_LANGUAGE, keep=["row"])
    return marked.where(F.col("lang_pred") != UNKNOWN).select("row.*")


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of exact copies."""
    return mark_copies(docs).where("kept").select("doc.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, and all without an id."""
    stays = near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(stays, "doc_id", "left_semi").select(*docs.columns).unionAll(docs.where("doc_id is null"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth."""
    marked = mark_passages(_whole(docs), read_table(spark, folder, "benchmark"), keep=["row"])
    return marked.where(~is_contaminated()).select("row.*")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents in training sequences, with their token ids."""
    return pieces_of(docs)


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents; each is written to the shared folder before the next reads it."""
    docs = read_table(spark, folder, "documents")
    base = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{base}/{number}")
        docs = spark.read.parquet(f"{base}/{number}")
    return docs
