"""The corpus operators as jobs over a folder of tables, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysheaf.llm.alignment import align_tokens
from paysheaf.llm.decontaminate import find_benchmark_passages
from paysheaf.llm.licenses import scan_licenses
from paysheaf.llm.line_dedup import remove_repeated_lines
from paysheaf.llm.mixing import mix_sources
from paysheaf.llm.ngram_join import near_copies
from paysheaf.llm.packing import pack_documents
from paysheaf.llm.personal_data import find_personal_data
from paysheaf.llm.phrase_dedup import remove_recurring_passages
from paysheaf.llm.quality_model import score_quality
from paysheaf.llm.quality_rules import quality_report
from paysheaf.llm.substring_dedup import remove_repeated_strings
from paysheaf.llm.tokens import ByteTokenizer, tokenizer_file


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases, notices and labels of every document."""
    return scan_licenses(table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality model's score of every document."""
    return score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the line-first quality rules for every document."""
    return quality_report(table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document."""
    return find_personal_data(table(spark, folder, "documents"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps once strings of 100 bytes seen earlier are gone."""
    return remove_repeated_strings(table(spark, folder, "documents")).drop("kept")


def recurring_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps once passages of 50 words from earlier documents are gone."""
    return remove_recurring_passages(table(spark, folder, "documents")).drop("kept")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_copies(table(spark, folder, "documents"))


def lines_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that match an earlier one."""
    return remove_repeated_lines(table(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with place and similarity."""
    return find_benchmark_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


# Long texts make up most of the mix, and English half of either kind; sources count alike.
MIX_WEIGHTS = {
    "domain": {"long-form": 3.0, "short-form": 2.0},
    "language": {"en": 3.0, "de": 1.0, "es": 1.0, "fr": 1.0},
}


def text_form() -> Column:
    """The domain of a document: texts of 4,000 characters or more are long-form."""
    return F.when(F.length("text") >= 4000, "long-form").otherwise("short-form")


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a mix of half the corpus's tokens, without their texts."""
    return mix_sources(table(spark, folder, "documents"), text_form(), MIX_WEIGHTS).drop("text")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 1,024 tokens, without its ids."""
    tokenizer = ByteTokenizer.load(tokenizer_file("byte_bpe_50k.json"))
    packed = pack_documents(table(spark, folder, "documents"), tokenizer)
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary match in every document."""
    tokenizer = ByteTokenizer.load(tokenizer_file("byte_bpe_50k.json"))
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        return align_tokens(table(spark, folder, "documents"), tokenizer, file.read())[0]
