"""Column expressions and joins shared by the corpus operators.

The operators work on narrow projections with internal column names and only join back to the input at the end, so
extra input columns never collide with theirs.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.operators.joins import broadcast_if_small

# Broadcast narrow key tables of up to this many rows to avoid shuffling the document text.
MAX_BROADCAST_KEYS = 1_000_000


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return F.col("doc_id").cast("long")


def utf8_bytes(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def map_texts(function: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply ``function`` as an Arrow UDF to batches of the ``text`` column, encoded by ``utf8_bytes``."""

    def apply(texts: pa.Array) -> pa.Array:
        return function(texts)

    return F.arrow_udf(apply, result_type)(utf8_bytes())


def content_hash(*columns: str) -> Column:
    """Return a 64-bit hash of the columns, used to distinguish rows with duplicate or null ids."""
    return F.xxhash64(
        *(
            part
            for name in columns
            for part in (F.isnull(name), F.col(name).cast("string"))
        )
    )


def free_name(rows: DataFrame, name: str) -> str:
    """Prefix ``name`` with one or more underscores so that it doesn't collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    name = f"_{name}"
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def match(rows: DataFrame, lookup: DataFrame, how: str, **keys: Column) -> DataFrame:
    """Perform a null-safe join, where ``keys`` maps each join key of ``lookup`` to an expression over ``rows``.

    Except in semi and anti joins, the non-key columns of ``lookup`` are added, overwriting any with the same name.
    """
    aliases = {name: free_name(rows, name) for name in lookup.columns}
    condition = [key.eqNullSafe(F.col(aliases[name])) for name, key in keys.items()]
    joined = rows.join(lookup.toDF(*aliases.values()), condition, how)
    if how in ("semi", "anti"):
        return joined
    value_columns = {
        name: F.col(alias) for name, alias in aliases.items() if name not in keys
    }
    return joined.withColumns(value_columns).drop(*aliases.values())


def filter_documents_by_keys(
    documents: DataFrame, document_keys: DataFrame, how: str
) -> DataFrame:
    """Filter documents with a ``semi`` or ``anti`` join against a materialized table of (doc_id, text_key)."""
    keys = broadcast_if_small(
        document_keys.select("doc_id", "text_key"), MAX_BROADCAST_KEYS
    )
    return match(documents, keys, how, doc_id=doc_id(), text_key=content_hash("text"))


def merge_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Merge overlapping or adjacent (start, end) intervals into one sorted ``spans`` array per document."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_group_id = F.count_if(F.col("start") > F.col("reach")).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        spans.withColumn("reach", previous_max_end)
        .withColumn("stretch", span_group_id)
        .groupBy(*keys, "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def total_span_length(spans: str) -> Column:
    """Return the total length of an array of spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
