"""From crawled documents to token files for training.

Documents of unclear language go, one document of each group of near duplicates stays, documents with benchmark passages
go, the rest is mixed to the sources' weights, and the mix is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.context import new_run_dir
from skyledger.llm import contamination, jobs, language, minhash, mixing, token_files
from skyledger.sources.feeds import table_path


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose language is clear. The languages are learned from the documents' own labels."""
    return language.keep_identified(docs, language.learn_languages(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group that shares 80% of its five-word shingles."""
    return minhash.drop_near_duplicates(docs, shingle_words=5, percent=80)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents without ten consecutive words of a benchmark item."""
    return contamination.drop_contaminated(docs, spark.read.parquet(table_path(folder, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents as often as their source's weight asks for."""
    return mixing.mixed_documents(docs, jobs.SOURCE_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token files, and return what they hold."""
    path = new_run_dir(spark, "token-files")
    tokenizer = jobs.tokenizer_path(jobs.WORD_TOKENIZER)
    token_files.write_token_files(docs, path, tokenizer, jobs.END_ID, drops_space=True)
    return token_files.read_token_files(spark, path)


STAGES = [
    ("language", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("mix", mix),
    ("token files", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``. Each stage's result is written and read again by the next."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        path = new_run_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
