"""From raw documents to a training mix, stage by stage.

Each stage takes (spark, docs, folder), works on all its predecessor kept and
returns the documents that go on; ``run`` writes every result before the next
stage reads it.  Rows are told apart by a number of their own, ``_row``, which the
first stage gives them and the last one drops, as ids may be missing or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysheaf.llm.decontaminate import find_benchmark_passages
from paysheaf.llm.jobs import MIX_WEIGHTS, table, text_form
from paysheaf.llm.line_dedup import remove_repeated_lines
from paysheaf.llm.mixing import mix_sources
from paysheaf.llm.ngram_join import near_copies
from paysheaf.llm.quality_rules import judge_quality
from paysheaf.llm.storage import stored


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, stored if it is new, so that each row keeps its number."""
    return docs if "_row" in docs.columns else stored(docs.withColumn("_row", F.monotonically_increasing_id()))


def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that are no text, and documents that fail the quality rules."""
    kept = judge_quality(docs).where("kept").withColumn("text", F.col("clean_text"))
    kept = kept.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)
    return kept.withColumn("_row", F.monotonically_increasing_id())


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that match an earlier one, and documents with nothing left."""
    docs = numbered(docs)
    # Rows without an id are documents of their own.
    known = docs.withColumns({"_id": F.col("doc_id"), "doc_id": F.coalesce("doc_id", -1 - F.col("_row"))})
    kept = remove_repeated_lines(known).where("text RLIKE '[^ \\\\t-\\\\r]'")
    return kept.withColumn("doc_id", F.col("_id")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near copies, that of the smallest doc_id; missing ones come last."""
    docs = numbered(docs)
    groups = near_copies(docs.withColumn("doc_id", F.col("_row"))).withColumnRenamed("doc_id", "_row")
    place = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "_row")
    first = groups.join(docs.select("_row", "doc_id"), "_row").groupBy("component_id").agg(F.min(place).alias("first"))
    return docs.join(first.select("first._row"), "_row", "left_semi").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    docs = numbered(docs)
    found = find_benchmark_passages(docs.withColumn("doc_id", F.col("_row")), table(spark, folder, "benchmark"))
    return docs.join(found.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Choose documents to match the target weights."""
    return mix_sources(docs, text_form(), MIX_WEIGHTS).drop("_row")


STAGES = [
    ("quality rules", clean_documents),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` in ``folder``."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
