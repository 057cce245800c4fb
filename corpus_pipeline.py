"""From raw documents to packed training sequences, in stages.

Each stage takes what the one before it kept, as a written table, and
returns a table with the same columns; the last returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattscore.llm.decontamination import find_contamination
from wattscore.llm.jobs import held_out, word_vocabulary
from wattscore.llm.language import UNDETERMINED, train, with_language
from wattscore.llm.near_duplicates import near_duplicates
from wattscore.llm.packing import pack
from wattscore.llm.secret_scan import mask_secrets
from wattscore.session import run_folder, stored


#: Stands for a missing id in joins.
NO_ID = -(1 << 63)


def _named(docs: DataFrame) -> DataFrame:
    """Documents as one column beside their id and a hash of their text.

    The text counts too, as documents may share an id or have none; and as
    the documents are one column, theirs may have any names.
    """
    return docs.select(F.struct("*").alias("doc"), F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.xxhash64("text").alias("hash"))


def _judged(docs: DataFrame, verdicts: DataFrame, how: str) -> DataFrame:
    """The rows of ``docs`` that are in ``verdicts`` (``left_semi``) or not (``left_anti``), by ``doc_id`` and ``version``."""
    told = verdicts.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.col("version").alias("hash")).distinct()
    return _named(docs).join(told.hint("shuffle_hash"), ["id", "hash"], how)


def store_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document the language that its text is in, and drop those without any letter.

    The model learns from the labelled documents.  Its finding takes the place
    of the label, which is often missing or wrong.  Null and empty texts go;
    an empty table stays empty.
    """
    model = train(docs.where(F.col("doc_id").isNotNull() & ~held_out()))
    return with_language(docs, model).where(F.col("lang") != UNDETERMINED)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest id; those without an id come last.

    Null and empty texts are duplicates of each other.  An empty table stays empty.
    """
    found = stored(near_duplicates(docs, shingle=4, radius=4), "near-duplicates")
    first = found.groupBy("component").agg(F.min_by(F.struct("doc_id", "version"), F.struct(F.isnull("doc_id"), "doc_id", "version")).alias("kept"))
    # What is still repeated are rows with the same id and text.
    return _judged(docs, first.select("kept.*"), "left_semi").dropDuplicates(["id", "hash"]).select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark; null and empty texts hold none.  An empty table stays empty."""
    found = find_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _judged(docs, found.where("contaminated"), "left_anti").select("doc.*")


def mask_found_secrets(spark: SparkSession, docs: DataFrame, folder: str, ledger: str | None = None) -> DataFrame:
    """Replace the secrets in all documents by a mask, and count the characters anew if there is a column ``n_chars``.

    Runs that name the same ``ledger`` folder scan only new texts.  Null and
    empty texts stay as they are; an empty table stays empty.
    """
    masked = mask_secrets(docs, ledger or run_folder(spark, "secret-ledger"))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens; null and empty texts count as an end mark.  An empty table gives no rows."""
    return pack(docs, word_vocabulary())


STAGES = [
    ("language identification", store_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret masking", mask_found_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; the table between two stages is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
