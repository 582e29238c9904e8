"""Queries that run each corpus operator on a full table with its production settings.

The data directory holds ``documents`` (doc_id, text, source), ``embeddings`` (vec_id, embedding) and
``pages`` (page_id, url, html). Vocabularies are read from ``tokenizer_dir``, by default ``$TOKENIZER_DIR``.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    floor,
    length,
    lit,
    lower,
    lpad,
    map_from_entries,
    sha2,
    size,
    struct,
    transform,
    xxhash64,
)

from policyrisk.llm import (
    bpe,
    main_text,
    max_score,
    mixing,
    neighbours,
    sharding,
    simhash,
    warc,
)
from policyrisk.llm.html_examples import generate_labelled_pages
from policyrisk.llm.quality import QualityModel
from policyrisk.llm.rows import ensure_min_parallelism
from policyrisk.llm.token_counts import TokenCounter, count_tokens
from policyrisk.sources.scratch import materialize, new_scratch_path
from policyrisk.sources.tables import table_path

VOCABULARY = "byte_bpe_50k"
CONTEXT_TOKENS = 1024
N_SHARDS = 24
ROW_OVERHEAD_BYTES = 8
QUANTISATION_STEPS = 256
MIX_CONFIG = mixing.MixConfig(weights=(5, 2, 1), total_share=1.5, max_repeats=2)

# DuckDB reference implementation of ``exact_top_scores``, written for clarity rather than scale.
EXACT_TOP_SCORES_SQL = """
WITH quantised AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS steps
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
),
scored AS (
    SELECT
        q.vec_id AS query_id,
        other.vec_id,
        coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.steps, other.steps)]), 0)::BIGINT AS score
    FROM quantised AS q JOIN quantised AS other ON q.vec_id % 50 = 0 AND q.vec_id <> other.vec_id
)
SELECT
    query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id,
    score
FROM scored
QUALIFY rank <= 5
"""


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_path(data_dir, table))


def vocabulary_path(extension: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of the production vocabulary file with the given extension."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], f"{VOCABULARY}.{extension}"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context length."""
    counter = TokenCounter(vocabulary_path("json", tokenizer_dir))
    return count_tokens(
        _read_repartitioned(spark, data_dir, "documents"), counter
    ).select(
        "doc_id",
        length(_to_utf8_bytes("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product for every twentieth vector, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter("vec_id % 20 = 0"), k=20
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards balanced by bytes, co-locating identical texts."""
    text_bytes = _to_utf8_bytes("text")
    doc_stats = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        xxhash64(text_bytes).alias("content"),
    )
    sharded = sharding.assign_shards(
        materialize(doc_stats), "content", "size", n_shards=N_SHARDS
    )
    return sharding.assign_slots(sharded, "content", "doc_id").selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good text, and whether to keep it."""
    docs = _read_repartitioned(spark, data_dir, "documents")
    return (
        QualityModel.fit(docs).classify(docs).select("doc_id", "quality_score", "keep")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write pages to WARC archives, with duplicates as revisit records, then read back and list the records."""
    archive_dir = output or new_scratch_path(spark, "archives")
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    warc.write_archives(
        warc.build_page_chunks(read_table(spark, data_dir, "pages"), now), archive_dir
    )
    return warc.list_records(warc.read_archives(spark, archive_dir)).select(
        warc.extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.extract_page_id("refers_to").alias("refers_to"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest document id in its near-duplicate cluster."""
    clustered = simhash.near_duplicates(
        _read_repartitioned(spark, data_dir, "documents")
    )
    return clustered.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate such as menus, notices and comments."""
    classifier = main_text.fit_block_classifier(generate_labelled_pages(spark))
    extracted = main_text.extract_main_text(
        _read_repartitioned(spark, data_dir, "pages"), classifier
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def exact_top_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 5 matches by quantised inner product for every fiftieth vector, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings").filter(
        neighbours.is_finite(col("embedding"))
    )

    def to_posting(x: Column, term: Column) -> Column:
        return struct(term, floor(QUANTISATION_STEPS * x.cast("double")))

    postings = transform("embedding", to_posting)
    return max_score.top_k(
        vectors,
        vectors.filter("vec_id % 50 = 0"),
        5,
        "vec_id",
        map_from_entries(postings),
    )


def encoded_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    return encode_with_digests(
        _read_repartitioned(spark, data_dir, "documents"), tokenizer_dir
    ).drop("token_ids")


def encode_with_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode each row as token ids, with SHA-256 digests for verifying the ids and the decoded bytes."""
    codec = bpe.Codec.from_file(vocabulary_path("tiktoken", tokenizer_dir))
    return bpe.round_trip(docs, codec).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, along with its source's target."""
    plan = mixing.plan_mix(read_table(spark, data_dir, "documents"), MIX_CONFIG)
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "copies * size AS taken"
    )


def _read_repartitioned(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return ensure_min_parallelism(read_table(spark, data_dir, table))


def _to_utf8_bytes(text: str) -> Column:
    return coalesce(col(text).cast("binary"), lit(b""))
