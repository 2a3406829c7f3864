"""Turn raw documents into token records for training, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that the stage before
it kept. Documents that the quality rules reject go first, then all but one of
each group of near duplicates, then those that hold benchmark items. What is left
is mixed to the sources' target weights and written as token records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pvpsettle.llm import balanced_mix, contamination, near_duplicates, quality_rules, token_records
from pvpsettle.llm.queries import END_ID, TOKENIZER, source_weight, table
from pvpsettle.session import work_dir


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.keep_first(docs, work_dir(spark, "near-duplicates"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return contamination.drop_leaks(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return balanced_mix.take_mix(docs, work_dir(spark, "mix"), source_weight)


def write_token_records(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    target = work_dir(spark, "token-records")
    token_records.write_records(docs, target, token_records.tokenizer_file(TOKENIZER), END_ID)
    return token_records.read_records(spark, target)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token records", write_token_records),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``; each stage's result is stored before the next begins."""
    target = work_dir(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
