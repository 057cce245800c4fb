"""Day documents exported as JSON lines.

Document stores export timestamps as ``{"$date": "...Z"}`` and non-finite
numbers as strings ("NaN").  The reader declares the exported shape (no
schema inference), converts dates to ``timestamp_ntz`` holding UTC and sends
lines that do not parse to a reject folder instead of failing the job.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattscore.sources import schemas

CORRUPT = "_corrupt_record"
DATE = T.StructType([T.StructField("$date", T.StringType())])


def _exported(t: T.DataType) -> T.DataType:
    """The JSON-export form of a type: timestamps become ``{$date}``."""
    if isinstance(t, T.TimestampNTZType):
        return DATE
    if isinstance(t, T.StructType):
        return T.StructType([T.StructField(f.name, _exported(f.dataType)) for f in t.fields])
    if isinstance(t, T.ArrayType):
        return T.ArrayType(_exported(t.elementType))
    return t


def date_value(c: Column) -> Column:
    """``{$date: 'yyyy-MM-ddTHH:mm:ss[.ffffff]Z'}`` to ``timestamp_ntz`` (UTC)."""
    text = F.regexp_replace(F.regexp_replace(c.getField("$date"), "T", " "), "Z$", "")
    return text.try_cast("timestamp_ntz")


def _typed(c: Column, t: T.DataType) -> Column:
    if isinstance(t, T.TimestampNTZType):
        return date_value(c)
    if isinstance(t, T.StructType):
        return F.when(c.isNotNull(), F.struct(*[_typed(c.getField(f.name), f.dataType).alias(f.name) for f in t.fields]))
    if isinstance(t, T.ArrayType):
        return F.transform(c, lambda x: _typed(x, t.elementType))
    return c


def _bad_date(c: Column, t: T.DataType) -> Column:
    """Whether any date inside the value does not parse."""
    if isinstance(t, T.TimestampNTZType):
        return c.isNotNull() & date_value(c).isNull()
    if isinstance(t, T.StructType):
        return reduce(or_, (F.coalesce(_bad_date(c.getField(f.name), f.dataType), F.lit(False)) for f in t.fields))
    if isinstance(t, T.ArrayType) and not isinstance(t.elementType, T.AtomicType):
        return F.coalesce(F.exists(c, lambda x: _bad_date(x, t.elementType)), F.lit(False))
    return F.lit(False)


def read_json_documents(spark: SparkSession, path: str, schema: T.StructType = schemas.PLANNED_DOC,
                        reject_path: str | None = None) -> DataFrame:
    """Read JSON-lines day documents into ``schema``.

    Lines that are not valid JSON for the exported shape, or hold a date that
    does not parse, are written as they are to ``reject_path`` when it is given and
    are never part of the result.
    """
    exported = T.StructType(
        [T.StructField(f.name, _exported(f.dataType)) for f in schema.fields]
        + [T.StructField(CORRUPT, T.StringType())]
    )
    lines = spark.read.text(path).where("trim(value) != ''")
    document = F.from_json("value", exported, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    parsed = lines.select("value", document.alias("doc"))
    rejected = F.col("doc").isNull() | F.col(f"doc.{CORRUPT}").isNotNull() | _bad_date(F.col("doc"), schema)
    if reject_path is not None:
        parsed.where(rejected).select("value").write.mode("overwrite").text(reject_path)
    return parsed.where(~rejected).select(*[_typed(F.col(f"doc.`{f.name}`"), f.dataType).alias(f.name) for f in schema.fields])


def write_json_documents(docs: DataFrame, path: str) -> None:
    """Export documents as JSON lines in the document-store form."""
    def exported(c: Column, t: T.DataType) -> Column:
        if isinstance(t, T.TimestampNTZType):
            return F.when(c.isNotNull(), F.struct(
                F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("$date")))
        if isinstance(t, T.StructType):
            return F.when(c.isNotNull(), F.struct(*[exported(c.getField(f.name), f.dataType).alias(f.name)
                                                    for f in t.fields]))
        if isinstance(t, T.ArrayType):
            return F.transform(c, lambda x: exported(x, t.elementType))
        return c

    fields = docs.schema.fields
    line = F.to_json(F.struct(*[exported(F.col(f.name), f.dataType).alias(f.name) for f in fields]),
                     {"ignoreNullFields": "false"})
    # Non-finite doubles are written as strings, which the reader accepts.
    line = F.regexp_replace(line, r":(NaN|-?Infinity)([,}\]])", ':"$1"$2')
    docs.select(line.alias("value")).write.mode("overwrite").text(path)
