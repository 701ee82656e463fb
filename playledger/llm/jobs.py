"""Job entry points. Each applies one corpus operator to a full table in the data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm import (
    decontamination,
    language,
    mixing,
    neighbours,
    quality,
    quotes,
    sharding,
    simhash,
    warc,
)
from playledger.llm.frames import total_span_length, utf8_bytes
from playledger.llm.recipe import (
    MIN_QUALITY_SCORE,
    MIX_BUDGET,
    MIX_WEIGHTS,
    is_held_out,
    read_corpus_table,
)
from playledger.llm.substrings import remove_repeats
from playledger.operators.joins import lookup_join
from playledger.runtime import materialize, create_work_folder


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to Zstandard WARC files with deduplicated payloads, then read back and list the records."""
    archive_dir = f"{output or create_work_folder(spark)}/archives"
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    headers = F.col("headers")
    records = materialize(
        warc.read_archives(spark, archive_dir).select(
            headers["page-id"].cast("long").alias("page_id"),
            headers["warc-type"].alias("record_type"),
            F.coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
                "stored_as"
            ),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
            "error",
        )
    )
    is_revisit = F.col("record_type") == "revisit"
    payload_columns = ("payload_bytes", "payload_digest")
    responses = (
        records.filter(~is_revisit)
        .select("stored_as", F.col("page_id").alias("response"), *payload_columns)
        .distinct()
    )
    return lookup_join(records.drop(*payload_columns), responses, ["stored_as"]).select(
        "page_id",
        *payload_columns,
        "record_type",
        F.when(is_revisit, F.col("response")).alias("refers_to"),
        "error",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document, and report deduplication results per document."""
    return remove_repeats(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        _n_bytes_column(),
        total_span_length("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 13-gram overlaps with the benchmark, and flag documents where they cover at least 5% of the words."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_list = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return decontamination.find_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(item_list, 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources to their target weights, and report the number of words sampled from each document."""
    mixture = mixing.mix(
        read_corpus_table(spark, data_dir, "documents"),
        mixing.cycle_weights(*MIX_WEIGHTS),
        MIX_BUDGET,
    )
    return mixture.usage().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the ten nearest neighbours of each vector whose id is a multiple of 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(embeddings),
        embeddings.filter(F.col("vec_id") % 100 == 0),
    )


def document_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents to shards of at most 16 MiB of text, and return each document's shard assignment."""
    assigned = sharding.assign_shards(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    written = sharding.write_shards(
        assigned, f"{output or create_work_folder(spark)}/shards"
    )
    return written.select(
        "doc_id", _n_bytes_column(), "shard", "shard_prefix", "shard_bytes"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the id of the first document in its near-duplicate cluster."""
    clusters = simhash.near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return clusters.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on 75% of the labels and score every document."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = quality.score_quality(
        documents,
        quality.train_quality_classifier(documents, labels.filter(~is_held_out())),
    )
    return scored.select(
        "doc_id",
        _held_out_column(),
        "score",
        (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and predict the language of every document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    predictions = language.identify_languages(
        documents, language.train_language_classifier(documents.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", _held_out_column(), "lang_pred", "score", "family"
    )


def reply_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link messages by their quoted text, and format the reply chains as chats with the quotes removed."""
    return quotes.format_conversations(
        quotes.link_replies(read_corpus_table(spark, data_dir, "conversations"))
    )


def _n_bytes_column() -> Column:
    return F.length(utf8_bytes()).cast("long").alias("n_bytes")


def _held_out_column() -> Column:
    return is_held_out().alias("held_out")
