"""Named corpus jobs: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` is a folder of Parquet tables.  Every job applies one operator of
this package to its whole table and reports one row per document, page or
conversation; call the operators directly for their full outputs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taskweave.llm.chat import conversation_digests, expand_conversations
from taskweave.llm.decontamination import find_contamination, is_contaminated
from taskweave.llm.jaccard import join_similar
from taskweave.llm.licenses import scan_licenses
from taskweave.llm.mixing import mix_sources
from taskweave.llm.quality import judge_quality
from taskweave.llm.repeats import remove_repeats
from taskweave.llm.search import search_documents
from taskweave.llm.secret_scan import find_secrets, span_list
from taskweave.llm.toxicity import score_toxicity, train_toxicity
from taskweave.llm.warc import page_of, read_archives, write_archives
from taskweave.session import run_folder


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def trusted_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids of the documents labelled as good."""
    return _table(spark, base_dir, "labels").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are fit for training, with the measures behind it."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    judged = judge_quality(docs, trusted_documents(spark, base_dir))
    return judged.select("doc_id", "verdict.*")


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document the balanced mixture takes."""
    mixed = mix_sources(_table(spark, base_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "rate")


def conversation_examples(turns: DataFrame) -> DataFrame:
    """Format conversations into examples and report what they hold."""
    return conversation_digests(expand_conversations(turns))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how much of them."""
    found = find_contamination(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated())


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that links of similar texts connect."""
    return join_similar(_table(spark, base_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id", "class_id")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where documents hold keys, passwords and random tokens."""
    found = find_secrets(_table(spark, base_dir, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda x: x["kind"] != "random")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(span_list(known), 256).alias("base_sha256"),
                        span_list(F.col("secrets")).alias("spans"))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity scores of all documents by a model that has not seen the labels
    of a fifth of them, the held-out documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    model = train_toxicity(docs, _table(spark, base_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "sentences")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which licenses documents name, or quote at length."""
    found = scan_licenses(_table(spark, base_dir, "documents"))

    def labels(column: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(column)), ",")

    starts = F.col("phrases.start")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(F.col("phrases.label")).alias("base_labels"),
        labels(F.concat("phrases.label", "passages.label")).alias("labels"),
        F.coalesce(F.array_max("passages.cover"), F.lit(0.0)).alias("score"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages and report the records that the archives hold."""
    pages, path = _table(spark, base_dir, "pages"), run_folder(spark, "archives")
    write_archives(pages, path, dt.datetime.now(dt.timezone.utc))
    kind = pages.schema["page_id"].dataType
    return read_archives(spark, path, payload=False).select(
        page_of(F.col("record_id")).cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_of(F.col("refers_to")).cast(kind).alias("refers_to"), "url")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without the text of earlier ones."""
    left = remove_repeats(_table(spark, base_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_documents(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
