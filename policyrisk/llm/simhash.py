"""Near-duplicate detection using SimHash with deletion-variant signatures.

Fingerprints are split into only d // 2 + 1 segments, so any two within Hamming distance d differ by
at most one bit in some segment. Each distinct segment value is indexed with one bit masked at a time,
and an equi-join on these variants pairs the values that are one bit apart. A variant has at most two
values, so that join cannot be skewed. The fingerprints with a given value, or pair of values, form a
candidate bucket (the ``cell`` column) and are compared pairwise.

Identical fingerprints are deduplicated first. Oversized buckets are split on further bits, without
losing a match, until all are small, so the work is never quadratic in cluster size. Each task emits a
spanning forest of its matches rather than every edge.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_get,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    min_by,
    sequence,
    shiftrightunsigned,
    struct,
    when,
)
from xxhash import xxh64_intdigest

from policyrisk.llm.rows import repeat_rows, row_key
from policyrisk.llm.texts import map_texts, lengths_to_offsets, slice_by_size
from policyrisk.operators.components import connected_components, find_local_components
from policyrisk.operators.joins import Lookup, merge_join, salted_join
from policyrisk.sources.scratch import materialize

BITS = 64
HASH_SEED = 42
CELL_SIZE = 256
MAX_DISTANCE = 9
COMPARISONS_PER_BATCH = 2**20

# Texts are processed in 64 kB chunks, each extended to the end of its last word.
STRETCH = re.compile(rb".{1,65536}\S*", re.DOTALL)


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of the full text as a bigint.

    Words are split on ASCII whitespace, and only A to Z are lower-cased. A bit is set if it is set
    in the XXH64 of more than half of the shingles, including duplicates. A text with too few words is
    a single shingle; a null text, or one without words, has the fingerprint 0.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        hashes = [
            _compute_simhash(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return pa.array(np.frombuffer(b"".join(hashes), np.int64))

    return map_texts(text, hash_batch, "long")


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    for shingles in _iter_shingle_chunks(text, shingle_words):
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hashes)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _iter_shingle_chunks(
    text: bytes, shingle_words: int
) -> Iterator[Iterable[Sequence[bytes]]]:
    """Yield the shingles that end in each chunk, to avoid holding all words of a long text in memory."""
    words = []
    for chunk in STRETCH.finditer(text):
        if new_words := chunk[0].lower().split():
            words = words[max(0, len(words) + 1 - shingle_words) :] + new_words
            yield zip(*(words[i:] for i in range(shingle_words)))
    if 0 < len(words) < shingle_words:
        yield [words]


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints match if they differ in at most ``max_distance`` bits; empty texts get no special
    treatment. Duplicate rows each get a result. Rows with a null id are matched too, but never supply
    a component's id. Other columns are ignored, and an empty input returns no rows.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words, doc_id, text)
    labelled = salted_join(
        fingerprints,
        _find_representatives(fingerprints, max_distance).drop("key"),
        ["fingerprint"],
    )
    component_id = col("leader.id").alias("component_id")
    return labelled.select(col("key.id").alias(doc_id), "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged row per ``near_duplicates`` component, choosing one with the smallest id."""
    representatives = _find_representatives(
        _compute_fingerprints(docs, shingle_words, doc_id, text), max_distance
    )
    copy_counts = representatives.filter("key = leader").select(
        "key", lit(1).alias("copies")
    )
    return repeat_rows(docs, row_key(doc_id, text), copy_counts)


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, doc_id: str, text: str
) -> DataFrame:
    fingerprint_col = fingerprint(text, shingle_words).alias("fingerprint")
    return materialize(docs.select(row_key(doc_id, text), fingerprint_col))


def _find_representatives(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its smallest ``key``, and its component's as ``leader``."""
    min_key = min_by("key", struct(col("key.id").isNull(), "key"))
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(min_key.alias("key"))
    )
    components = connected_components(find_spanning_edges(distinct, max_distance)).toDF(
        "fingerprint", "component"
    )
    representatives = (
        merge_join(distinct, components, "fingerprint")
        .groupBy("component")
        .agg(min_key.alias("leader"))
    )
    clustered = salted_join(components, representatives, ["component"])
    labelled = merge_join(distinct, clustered, "fingerprint", "left")
    return labelled.select(
        "fingerprint", "key", coalesce("leader", "key").alias("leader")
    )


def find_spanning_edges(
    distinct_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return ``fingerprint`` edges ``(a, b)`` with the same connected components as the full match graph."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The distance must be from 0 to {MAX_DISTANCE} bits.")
    n_segments = max(2, max_distance // 2 + 1)
    width = -(-BITS // n_segments)
    boundaries = [BITS * segment // n_segments for segment in range(n_segments + 1)]
    # Each value packs the segment into its low bits and the segment index above them.
    segments = [
        shiftrightunsigned("fingerprint", start).bitwiseAND(2 ** (end - start) - 1)
        + (segment << width)
        for segment, (start, end) in enumerate(pairwise(boundaries))
    ]
    postings = distinct_fingerprints.select(
        "fingerprint", explode(array(*segments)).alias("value")
    )
    value_counts = materialize(postings.groupBy("value").count())

    # Fingerprints that share a value go on both sides of its bucket. Variants are never negative, so
    # ``~value`` cannot collide with them.
    shared = value_counts.filter("count > 1").selectExpr(
        "~value AS cell", "value", "true AS low", "true AS high"
    )
    buckets = _bucket_by_wildcard_bit(value_counts, width).unionByName(shared)
    members = salted_join(
        postings, buckets, ["value"], census=value_counts, census_rows=col("count")
    ).drop("value")

    sides = (
        collect_list(when(col(side), col("fingerprint"))) for side in ("low", "high")
    )
    candidates = (
        _split_oversized_buckets(members, max_distance)
        .groupBy("cell")
        .agg(*sides)
        .drop("cell")
    )
    return candidates.mapInArrow(
        partial(_verify, max_distance=max_distance), "a long, b long"
    )


def _bucket_by_wildcard_bit(values: DataFrame, width: int) -> DataFrame:
    """Create a bucket for each pair of values that differ in one bit; ``high`` marks the one with it set."""
    wildcards = values.withColumn("position", explode(sequence(lit(0), lit(width - 1))))
    variant = expr(f"(value & ~shiftleft(1L, position)) * {BITS} + position").alias(
        "cell"
    )
    is_set = bit_get("value", "position") == 1
    matched = merge_join(
        *(wildcards.filter(side).select(variant) for side in (~is_set, is_set)), "cell"
    )
    return matched.withColumn("high", explode(lit([False, True]))).selectExpr(
        "cell",
        f"(cell DIV {BITS}) | shiftleft(bigint(high), int(cell % {BITS})) AS value",
        "NOT high AS low",
        "high",
    )


def _split_oversized_buckets(members: DataFrame, max_distance: int) -> DataFrame:
    """Split oversized buckets until none remain, ensuring that every matching pair still shares a bucket.

    The bits that vary within a bucket are assigned round-robin to ``max_distance + 1`` masks. A matching
    pair agrees under at least one, so each mask defines its own sub-buckets. Every iteration eliminates
    a fixed fraction of the varying bits, which bounds the iterations regardless of bucket size.
    """
    positions = (
        f"filter(sequence(0, {BITS - 1}), position -> bit_get(varying, position) = 1)"
    )
    masks = f"""transform(sequence(0, {max_distance}), turn -> aggregate(
        filter({positions}, (position, i) -> i % {max_distance + 1} = turn),
        0L,
        (mask, position) -> mask | shiftleft(1L, position)))"""
    finished = []
    while True:
        members = materialize(members)
        bucket_stats = members.groupBy("cell").agg(
            expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
            expr("any(low) AND any(high) AS has_pairs"),
            count("*").alias("n"),
        )
        # More than 2**max_distance distinct fingerprints vary in enough bits that no mask is empty.
        oversized = bucket_stats.filter(col("n") > max(CELL_SIZE, 2**max_distance))
        oversized = Lookup(
            oversized.selectExpr("cell", f"IF(has_pairs, {masks}, array()) AS masks"),
            ["cell"],
        )
        if oversized.table.isEmpty():
            return reduce(DataFrame.unionByName, finished, members)
        with_masks = oversized.attach(members)
        finished.append(with_masks.filter("masks IS NULL").drop("masks"))
        members = with_masks.withColumn("mask", explode("masks")).selectExpr(
            "xxhash64(cell, mask, fingerprint & mask) AS cell",
            "fingerprint",
            "low",
            "high",
        )


def _verify(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs in bulk, emitting an edge from each fingerprint to its local component's minimum."""
    for batch in batches:
        n_low, n_high = (
            side.value_lengths().to_numpy().astype(np.int64) for side in batch.columns
        )
        for buckets in slice_by_size(batch, n_low * n_high, COMPARISONS_PER_BATCH):
            lows, highs = buckets.columns
            high_offsets = lengths_to_offsets(highs.value_lengths().to_numpy())
            bucket = np.repeat(np.arange(len(buckets)), lows.value_lengths().to_numpy())
            n_pairs = np.diff(high_offsets)[bucket]
            a = np.repeat(lows.flatten().to_numpy(), n_pairs)
            indices = np.arange(len(a)) + np.repeat(
                high_offsets[bucket] - lengths_to_offsets(n_pairs)[:-1], n_pairs
            )
            b = highs.flatten().to_numpy()[indices]

            is_match = (np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance) & (
                a != b
            )
            nodes, roots = find_local_components(a[is_match], b[is_match])
            yield pa.record_batch(
                [nodes[nodes != roots], roots[nodes != roots]], ["a", "b"]
            )
