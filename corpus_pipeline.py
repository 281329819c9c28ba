"""Raw documents to tokenised training text, stage by stage.

Each stage takes (spark, docs, data_dir), works on all that the one before kept, and is stored
before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portolan.llm import jobs, mixing, near_duplicates, quality_rules, surrogates
from portolan.sources.sinks import stage_table
from portolan.sources.tables import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return quality_rules.keep_good(docs, quality_rules.fit_rules(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return near_duplicates.drop_near_duplicates(docs)


def replace_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with surrogates instead of private data."""
    return surrogates.replace_private(docs, jobs.surrogate_key(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the target proportions of domains, languages and sources."""
    return mixing.mix(docs, jobs.domain_of(), jobs.WEIGHTS)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document of the mix, with their number and digests."""
    return jobs.round_trip(docs, "ids")


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("private data", replace_private_data),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for _, stage in STAGES[:-1]:
        docs = stage_table(stage(spark, docs, data_dir), "corpus")
    return STAGES[-1][1](spark, docs, data_dir)
