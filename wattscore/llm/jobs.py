"""The operators over the tables of a folder, with production parameters.

Each job takes the session and a folder with one Parquet table per name.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattscore.llm.chat import format_conversations, read_conversations
from wattscore.llm.decontamination import find_contamination
from wattscore.llm.language import identify, train
from wattscore.llm.licenses import find_licenses
from wattscore.llm.main_text import extract_main_text, train as train_main_text
from wattscore.llm.near_duplicates import near_duplicates
from wattscore.llm.nearest import nearest_vectors
from wattscore.llm.packing import pack
from wattscore.llm.page_examples import example_pages
from wattscore.llm.ranking import rank_documents
from wattscore.llm.repeats import remove_repeats
from wattscore.llm.secret_scan import scan_documents
from wattscore.llm.turn_repair import repair_turns
from wattscore.llm.warc import read_archives, write_archives
from wattscore.session import run_folder, stored


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_vocabulary() -> str:
    """The word-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every 20th vector, by inner product."""
    return nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def document_secrets(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Counts, places and a digest of the secrets in every document.

    Runs that name the same ``ledger`` folder scan only what is new; without one all texts are scanned.
    """
    found = scan_documents(_table(spark, folder, "documents"), ledger or run_folder(spark, "secret-ledger"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.rule == kind)).cast("long").alias(f"n_{kind}")
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s.rule, s.start, s.end)), ",")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training, a quarter of all by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    docs = _table(spark, folder, "documents")
    model = train(docs.where(F.col("doc_id").isNotNull() & ~held_out()))
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back."""
    files = write_archives(_table(spark, folder, "pages"), run_folder(spark, "archives"))
    return read_archives(files, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, as learned from marked example pages."""
    texts = extract_main_text(_table(spark, folder, "pages"), train_main_text(example_pages()))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Conversations formatted for training, written, read back and summed up in digests."""
    formatted = stored(format_conversations(turns), "conversations").withColumn("formatted_chars", F.char_length("formatted").cast("long"))
    read = read_conversations(formatted, "formatted_chars")
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    trained = F.array_join("trained", "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                       F.char_length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"), "formatted_chars")


def repaired_conversation_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and a digest of the repaired turns of all ``conversations``."""
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit(":"), t.text)), "\n")
    return repair_turns(turns, conversations).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", F.sha2(told, 256).alias("repaired_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training sequences of at most 4096 tokens."""
    return pack(_table(spark, folder, "documents"), word_vocabulary())


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and a digest of every document after repeated passages are removed."""
    kept = remove_repeats(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    found = find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and the component of every document."""
    return near_duplicates(_table(spark, folder, "documents")).select("doc_id", "fingerprint", "component_id")


def documents_for_questions(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that fit each benchmark item best by its words."""
    return rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices in every document."""
    return find_licenses(_table(spark, folder, "documents"))
