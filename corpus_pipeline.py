"""From raw documents to packed training sequences, in stages that each write their result.

Run :func:`run`, or the functions of ``STAGES`` one by one: each takes
``(spark, docs, folder)`` with the documents that its predecessor kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import language, lines, packing, repeats, simhash
from reelhouse.llm.queries import documents, tokenizer
from reelhouse.llm.shared import Staged, row_key


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language the model, trained on their own labels, accepts."""
    known = docs.where(F.col("doc_id").isNotNull() & ~language.held_out())
    found = language.identify_language(docs, language.train_language_model(known))
    return found.where("accepted").select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines like earlier ones; those of which nothing is left go."""
    found = lines.keep_one_line(docs)
    left = found.where(r"n_removed = 0 or text rlike '[^ \\t-\\r]'")
    return left.select(*_with_text(docs, F.col("text")))


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group with nearly the same fingerprint: that of the smallest id, or any if none has an id."""
    keyed = docs.select(F.struct("*").alias("doc"), row_key().alias("key"))
    groups = simhash.grouped_rows(docs.select("doc_id", "text"), 3, 3, row_key().alias("key"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")).alias("first")
    stay = groups.groupBy("component").agg(first).select("first.key")
    stay = stay.join(groups.groupBy("key").agg(F.count("*").alias("n")), "key")
    kept = keyed.join(stay, "key")
    # Rows that agree in id and text share a key.
    return kept.where("n = 1").unionByName(kept.where("n > 1").dropDuplicates(["key"])).select("doc.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without long passages that also stand elsewhere; those of which nothing is left go."""
    found = repeats.remove_repeats(docs).where("n_removed = 0 or length(kept) > 0")
    # A cut can fall within a character; what is left of it is dropped.
    text = F.when(F.col("n_removed") > 0, F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit("")))
    return found.select(*_with_text(docs, F.coalesce(text, F.col("doc.text"))))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the documents, placed in sequences of 1024."""
    return packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"), end_id=2, size=1024)


def _with_text(docs: DataFrame, text: Column) -> list[Column]:
    """The columns of ``docs``, which lie in the struct ``doc``, with another text."""
    return [text.alias(name) if name == "text" else F.col("doc")[name].alias(name) for name in docs.columns]


STAGES = [
    ("language identification", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", keep_one_near_duplicate),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``, each written to the shared folder and read again.

    What a stage has written is deleted once the next one is done with it.
    """
    docs, before = documents(spark, folder), None
    for _, stage in STAGES:
        written = Staged(stage(spark, docs, folder))
        if before:
            before.discard()
        docs, before = written.df, written
    return docs
