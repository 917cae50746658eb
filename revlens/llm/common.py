"""What the text operators share: loading, word splitting, staged tables and keys of document rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.sources.tables import table_path
from revlens.workspace import fresh_dir

# ASCII white space: words are what lies between runs of it.
WHITE_SPACE = "[\\x20\\x09-\\x0D]+"
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def documents(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents")).select(*(columns or DOCUMENT_COLUMNS))


def words(text: Column) -> Column:
    """The words of ``text`` in order; null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, although ``body`` uses it inside lambdas."""
    return F.transform(F.array(value), body)[0]


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back, so that later steps neither repeat the
    work behind it nor depend on an executor that may be lost."""
    path = fresh_dir(df.sparkSession, "llm")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key() -> Column:
    """A 64-bit key of a document row that is never null. Rows with equal id and text share it; every operator
    gives such rows the same result, so joining on it is safe where ids repeat."""
    return F.xxhash64("doc_id", "text")


def packed(docs: DataFrame) -> DataFrame:
    """``docs`` as (row, doc_id, text): the whole row in one struct, so extra columns never clash with an
    operator's own names."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", "text")


def with_text(columns: list[str], text: Column) -> list[Column]:
    """The columns of a packed ``row`` with its text replaced and, where present, ``n_chars`` brought up to date."""
    new = {"text": text, "n_chars": F.length(text).cast("bigint")}
    return [new.get(c, F.col("row")[c]).alias(c) for c in columns]
