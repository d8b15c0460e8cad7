"""Prepare the documents of a corpus for training, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordloom.llm import contamination, mixing, quality, secrets, simhash
from wordloom.llm.queries import read
from wordloom.session import new_work_dir


def reject_poor_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the thresholds on length, symbols, stop words and repetition."""
    return quality.keep_good(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked by two bits or fewer."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item, not even a reworded one."""
    return contamination.drop_contaminated(docs, read(spark, folder, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document, with passwords, keys and tokens in its text masked."""
    return secrets.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated so that each source gives the same share of the text, in random order."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality rules", reject_poor_text),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_secrets),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each result is kept in the shared checkpoint folder."""
    docs = read(spark, folder, "documents")
    work = new_work_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
