"""From raw documents to a training mixture.

The stages run in order, each over everything that the one before has kept:
bad texts go, one document of each group of similar ones stays, documents that
hold benchmark passages go, secrets are blotted out, and the sources are mixed
to their target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskweave.llm.decontamination import find_contamination, is_contaminated
from taskweave.llm.jaccard import join_similar
from taskweave.llm.jobs import trusted_documents
from taskweave.llm.mixing import mix_sources
from taskweave.llm.quality import judge_quality
from taskweave.llm.secret_scan import redact_secrets
from taskweave.session import run_folder


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without those whose doc_id is in ``ids``; rows without an id stay."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    judged = judge_quality(docs, trusted_documents(spark, sf_dir))
    return judged.where("verdict.kept").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of similar
    ones.  Rows that share a doc_id count as one document."""
    groups = join_similar(docs)
    return _without(docs, groups.where("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, find_contamination(docs, items).where(is_contaminated()))


def blot_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark; n_chars follows the new text."""
    clean = redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mixture, with the column copies: how often each is
    taken.  Rows that share a doc_id are taken equally often."""
    copies = mix_sources(docs).groupBy(F.col("doc_id").alias("of")).agg(F.max("copies").alias("copies"))
    docs = docs.drop("copies")
    return docs.join(copies.where("copies > 0"), F.col("doc_id").eqNullSafe(F.col("of"))).drop("of")


STAGES = [
    ("quality rules", keep_good),
    ("similar documents", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", blot_out_secrets),
    ("source mixture", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each stage's result is
    written to the shared checkpoint folder and read again by the next."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(path := f"{folder}/{number}")
        docs = spark.read.parquet(path)
    return docs
