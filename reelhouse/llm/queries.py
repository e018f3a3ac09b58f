"""One job for each corpus operator, over the table ``documents`` of an input folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import alignment, bpe, divergence, exact, language, licenses, lines, packing, quality, repeats
from reelhouse.llm import repetition, simhash, token_files
from reelhouse.llm.shared import shared_folder


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer(name: str) -> str:
    """A file of the folder that the environment names in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licence that each document's whole text is, if any."""
    return licenses.scan_licenses(documents(spark, folder), licenses.known_licenses(spark))


def repetition_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat themselves too much, with the counts behind it."""
    return repetition.judge_repetition(documents(spark, folder))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles differ in up to three bits."""
    return simhash.simhash_groups(documents(spark, folder), shingle=3, distance=3)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    found = bpe.encode_and_decode(documents(spark, folder), tokenizer("word_bpe_49k.json"))
    return found.select(
        "doc_id",
        (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that also stand elsewhere."""
    found = repeats.remove_repeats(documents(spark, folder))
    size = F.coalesce(F.octet_length("doc.text"), F.lit(0)).cast("bigint")
    digest = F.sha2("kept", 256).alias("kept_sha256")
    return found.select("doc.doc_id", size.alias("n_bytes"), "n_removed", "n_spans", digest)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, by a model that learned from those not held out."""
    docs = documents(spark, folder)
    known = docs.where(F.col("doc_id").isNotNull() & ~language.held_out())
    found = language.identify_language(docs, language.train_language_model(known))
    return found.select("doc.doc_id", language.held_out("doc.doc_id").alias("held_out"), "lang_pred", "score", "accepted")


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Place and checksum of each document's ids, read back from newly written token files."""
    path = f"{shared_folder(spark)}/tokens-{os.urandom(8).hex()}"
    token_files.write_token_files(documents(spark, folder), tokenizer("byte_bpe_50k.json"), path, end_id=0)
    found = token_files.read_token_files(spark, path)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are equal but for white space, and which one stays."""
    return exact.exact_groups(documents(spark, folder))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that are nearly equal to earlier ones."""
    return lines.keep_one_line(documents(spark, folder)).select("doc.doc_id", "text", "n_lines", "n_removed")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    found = packing.pack_documents(documents(spark, folder), tokenizer("byte_bpe_50k.json"), end_id=2, size=1024)
    return found.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's chance of being good text, by a model that learned from labels not held out."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = quality.train_quality_model(docs, labels.where(~quality.held_out()))
    return quality.score_quality(docs, model).withColumn("held_out", quality.held_out())


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer line up in each document."""
    return alignment.align_tokens(documents(spark, folder), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their terms, and by which terms each stands out."""
    return divergence.source_divergence(documents(spark, folder))
