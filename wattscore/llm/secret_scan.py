"""Secrets in every version of every document, found once per distinct text.

Texts are addressed by their SHA-256.  A ledger, kept as a Parquet table,
says which rules each distinct text has been scanned with and what they
found.  A run scans only texts and rules that the ledger lacks, appends what
it finds, and joins the findings back to all documents with those texts.
Changing a rule's pattern makes it a new rule for the ledger.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattscore.session import stored


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose group ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int

    @property
    def version(self) -> str:
        told = f"{self.pattern}\n{self.group}\n{self.least}"
        return f"{self.kind}-{hashlib.sha256(told.encode()).hexdigest()[:12]}"


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    # A shorter run would be found and dropped; asking for 16 in the pattern skips it sooner.
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
)
SPAN = "struct<start:long,rule:string,end:long>"
LEDGER = f"blob binary, rules array<string>, spans array<{SPAN}>"


def scan_documents(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every document with the secrets in its text: ``doc_id``, ``blob`` and ``spans``.

    ``ledger`` is the folder of the ledger table, made on the first run.
    Spans count code points, end exclusive, and are sorted by start and then
    by the order of ``rules``; ``rule`` holds the kind.  Matches of one rule
    do not overlap; those of different rules may.

    A null text counts as empty.  Repeated rows, ids that are null or shared,
    and texts without findings all come back, with an empty list if nothing
    was found.  An empty table gives no rows.  A text that stands in the
    ledger twice, as two runs at once may leave it, has each span once.
    """
    spark = docs.sparkSession
    named = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", F.unhex(F.sha2("text", 256)))
    known = _read(spark, ledger)
    versions = F.array(*(F.lit(r.version) for r in rules))
    seen = known.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen"))
    holder = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))
    unseen = (named.groupBy("blob").agg(F.min(holder).alias("holder")).join(seen, "blob", "left")
              .withColumn("rules", F.array_except(versions, F.coalesce("seen", F.array().cast("array<string>"))))
              .where(F.size("rules") > 0).select("blob", "holder", "rules"))
    # The id is part of the key, so that a text with very many copies is no hot key.
    texts = named.withColumn("holder", holder).join(unseen.hint("shuffle_hash"), ["blob", "holder"]).select("blob", "rules", "text")
    found = texts.mapInArrow(lambda batches: _scan(batches, rules), LEDGER)
    found.dropDuplicates(["blob"]).write.mode("append").parquet(ledger)
    order = F.create_map(*(F.lit(x) for k, r in enumerate(rules) for x in (r.version, k)))
    kinds = F.create_map(*(F.lit(x) for r in rules for x in (r.version, r.kind)))
    current = F.filter(F.array_distinct(F.flatten(F.collect_list("spans"))), lambda s: F.array_contains(versions, s.rule))
    sorted_ = F.array_sort(F.transform(current, lambda s: F.struct(s.start.alias("start"), order[s.rule].alias("order"), s.end.alias("end"), kinds[s.rule].alias("rule"))))
    spans = F.transform(sorted_, lambda s: F.struct(s.start.alias("start"), s.rule.alias("rule"), s.end.alias("end")))
    # Written first: Spark splits a join where very many documents share a text only if no sum is part of it.
    findings = stored(_read(spark, ledger).where(F.size("spans") > 0).groupBy("blob").agg(spans.alias("spans")), "findings")
    return named.select("doc_id", "blob").join(findings, "blob", "left").select(
        "doc_id", "blob", F.coalesce("spans", F.array().cast(f"array<{SPAN}>")).alias("spans"))


def mask_secrets(docs: DataFrame, ledger: str, mask: str = "[secret]", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``.

    Takes ``doc_id``, ``text`` and any other columns.  Of overlapping secrets
    the first has the mask and the rest goes with it.  All rows and other
    columns stay as they are, null and empty texts too; an empty table stays empty.
    """
    found = scan_documents(docs, ledger, rules).where(F.size("spans") > 0).select(F.col("blob").alias("found_blob"), "spans").dropDuplicates(["found_blob"])
    marked = docs.select(F.struct("*").alias("doc"), F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("doc_blob")).join(
        found.hint("shuffle_hash"), F.col("doc_blob") == F.col("found_blob"), "left")

    @F.pandas_udf("string")
    def masked(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([None if text is None else _masked(text, a, b, mask) for text, a, b in zip(texts, starts, ends)], dtype=object)

    # Only texts with secrets go to Python.
    text = F.when(F.col("spans").isNull(), F.col("doc.text")).otherwise(
        masked(F.when(F.col("spans").isNotNull(), F.col("doc.text")), "spans.start", "spans.end"))
    return marked.select(*(text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))


def _masked(text: str, starts: Iterable[int], ends: Iterable[int], mask: str) -> str:
    pieces, at = [], 0
    for start, end in zip(starts, ends):
        if start >= at:
            pieces += text[at:start], mask
        at = max(at, end)
    return "".join(pieces) + text[at:]


def _read(spark: SparkSession, ledger: str) -> DataFrame:
    try:
        return spark.read.schema(LEDGER).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def _scan(batches: Iterator[pa.RecordBatch], rules: tuple[Rule, ...]) -> Iterator[pa.RecordBatch]:
    searches = {r.version: (re.compile(r.pattern, re.ASCII), r.group, r.least) for r in rules}
    kind = pa.list_(pa.struct([("start", pa.int64()), ("rule", pa.string()), ("end", pa.int64())]))
    for batch in batches:
        spans = []
        for text, wanted in zip(batch["text"], batch["rules"].to_pylist()):
            text = text.as_py()
            spans.append([
                {"start": m.start(), "rule": version, "end": m.end()}
                for version in wanted for search, group, least in [searches[version]]
                for m in search.finditer(text) if m.end(group) - m.start(group) >= least])
        yield pa.RecordBatch.from_pydict({"blob": batch["blob"], "rules": batch["rules"], "spans": pa.array(spans, kind)})
