"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the output
of the previous stage. All but the last return the retained documents with every column unchanged.

In every stage, empty input yields empty output, extra columns pass through regardless of name, null text is
treated as empty, and rows with a null id are dropped. The filtering stages deduplicate by id, keeping the row with
the maximum text value.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegrove.llm.corpus import exclude_rejected
from pricegrove.llm.decontamination import find_contamination
from pricegrove.llm.mixing import fit_domain_mixture
from pricegrove.llm.near_duplicates import find_near_duplicates
from pricegrove.llm.quality import score_quality
from pricegrove.llm.queries import read_table, token_round_trip
from pricegrove.session import new_work_folder
from pricegrove.sources.files import glob_paths, write_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, highly repetitive, or likely junk according to the quality rules' votes."""
    quality_df, _ = score_quality(docs)
    return exclude_rejected(docs, quality_df.where("NOT kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (five-word shingle similarity of at least 0.8)."""
    return exclude_rejected(docs, find_near_duplicates(docs).where("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return exclude_rejected(
        docs,
        find_contamination(docs, read_table(spark, sf_dir, "benchmark")).where(
            "contaminated"
        ),
    )


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample larger languages just enough for smaller ones to reach their target weight without upsampling."""
    mixture = fit_domain_mixture(
        docs, labelled=docs, domain_column="lang", budget=None, max_rate=1.0
    )
    return exclude_rejected(docs, mixture.rates.where("copies = 0"))


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return each document's position in them, along with the output ``folder``."""
    folder = new_work_folder(spark, "token-ids")
    return token_round_trip(docs, folder).withColumn("folder", F.lit(folder))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_languages),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet under ``output``.

    ``output`` defaults to a new shared directory. To resume an interrupted run over the same tables, pass its
    output directory: completed stages are read instead of recomputed, and partial writes are ignored.
    """
    output = output or new_work_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        if success_markers := glob_paths(spark, f"{output}/{stage_name}/*/_SUCCESS"):
            docs = spark.read.parquet(success_markers[0].removesuffix("/_SUCCESS"))
        else:
            docs = write_table(
                stage_fn(spark, docs, sf_dir),
                f"{output}/{stage_name}/{uuid.uuid4().hex}",
            )
    return docs
