"""From raw documents to token ids for training.

Each stage takes the rows that the stage before it kept and its result is written
to the shared checkpoint folder before the next one reads it:

1. ``quality`` removes documents that the quality classifier rejects,
2. ``near_copies`` keeps one document of each near-duplicate group,
3. ``benchmark`` cuts benchmark passages out,
4. ``tokens`` encodes what is left.

All but the last return the columns of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession

from kassa.config import table_path
from kassa.llm import bpe, decontamination, quality, similarity
from kassa.llm.frames import saved


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on ``labels``, doesn't reject."""
    return quality.keep_good(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return similarity.keep_one_of_each_group(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the ``benchmark`` items."""
    return decontamination.remove_benchmark_text(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def document_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The columns of ``docs`` other than the text, and its ``tokens``."""
    return bpe.encode_texts(docs, bpe.read_tokenizer())


STAGES = [("quality", good_documents), ("near_copies", distinct_documents), ("benchmark", clean_documents), ("tokens", document_ids)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
