"""From raw documents to training tokens, in five stages.

Each stage is a function of (spark, docs, source_dir) and works on all that the one
before it kept.  Its result is written as Parquet and read again, so a lost executor
never costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuator.llm.common import stored
from valuator.llm.mixing import mixed_documents
from valuator.llm.passages import without_repeated_passages
from valuator.llm.quality import good_documents
from valuator.llm.simhash import without_near_duplicates
from valuator.llm.tokenization import decoded, encoded
from valuator.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and their hosts' frequent lines."""
    return good_documents(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave each passage only in its first document; drop documents of which nothing is left."""
    return without_repeated_passages(docs).where("removed_passages = 0 OR text != ''").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates."""
    return without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat and leave out documents so that the sources have their target weights."""
    return mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token numbers of each document, as unsigned 32-bit integers, and the digest of the text that they spell."""
    return decoded(encoded(docs.select("doc_id", "source", "text"))).select(
        "doc_id", "source", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids",
        F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", cut_repeated_passages),
    ("near duplicates", keep_one_of_each_group),
    ("source mixing", mix_sources),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
