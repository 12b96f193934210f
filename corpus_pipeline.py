"""From raw documents to binary token files: quality, near duplicates, decontamination, mixing, encoding.

Each stage is a function of (spark, docs, tables_dir) and works on all documents that the stage
before kept. All but the last return documents with their columns; the last returns, for each
encoded document, where its ids stand in the token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabsight.llm.decontamination import drop_contaminated
from tabsight.llm.mixing import mix_documents
from tabsight.llm.near_duplicates import keep_one_per_group
from tabsight.llm.quality import fit_quality_trees, keep_good_documents
from tabsight.llm.token_files import encode_documents
from tabsight.session import new_run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that break the fixed limits or that the trees reject."""
    return keep_good_documents(docs, fit_quality_trees(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_per_group(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take every document as often as its source's share of the mix asks."""
    return mix_documents(docs)


def token_output(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the mix as binary token files and read them back."""
    return encode_documents(spark, tables_dir, docs)


STAGES = [
    ("quality rules", quality_rules),
    ("n-gram Jaccard join", near_duplicate_groups),
    ("benchmark decontamination", benchmark_decontamination),
    ("mixing sources", source_mix),
    ("token output", token_output),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table of documents; what each stage keeps is written to the shared folder."""
    root = new_run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{root}/{k}")
        docs = spark.read.parquet(f"{root}/{k}")
    return docs
