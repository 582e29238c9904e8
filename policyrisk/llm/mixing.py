"""Mix sources to target weights by systematic sampling, using only built-in Spark functions.

Each source gets a target word count, so each of its documents has target / source_size expected copies.
These are accumulated into a running total per source and shifted by one random offset. A document is
sampled once for every integer its interval crosses. Documents are sorted by size, so a source deviates
from its target by less than the size of its largest document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    regexp_count,
    spark_partition_id,
    struct,
    try_divide,
    xxhash64,
)

from policyrisk.llm.rows import column, repeat_rows, row_key
from policyrisk.operators.joins import MAX_BROADCAST_BYTES, salted_join
from policyrisk.operators.ranking import number_rows, running_totals
from policyrisk.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Store expected counts as decimals so their sums are exact and independent of partitioning.
DECIMAL_SCALE = 12
DECIMAL_TYPE = f"decimal(18, {DECIMAL_SCALE})"
BYTES_PER_SOURCE = 128


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for a data mix.

    ``weights`` is either a mapping by source (unlisted sources get 0) or a list cycled over the sources
    in code point order, nulls last. The total budget is ``total_share`` times the corpus word count.
    Each source is capped at ``max_repeats`` repeats, and its excess is redistributed by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_repeats: float = 4.0
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.total_share, self.max_repeats) < 0:
            raise ValueError(
                "A recipe needs weights, and none of its numbers can be negative."
            )


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``source``, ``size`` in words, ``source_size``, ``target`` and ``copies``.

    Null is treated as its own source, and null or empty texts have size 0. A source with no words or weight
    has target 0. Duplicate rows are all counted, other columns are ignored, and empty input returns no
    rows. The result is deterministic for a given seed, regardless of row order or partitioning.
    """
    plan = _build_plan(docs, config, row_key(doc_id, source, text), source, text)
    id_cols = [col("key.id").alias(doc_id), col("source.name").alias("source")]
    return plan.select(*id_cols, "size", "source_size", "target", "copies")


def mix(
    docs: DataFrame,
    config: MixConfig,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Repeat each row of ``docs``, unchanged, by its ``plan_mix`` copy count. Texts are shuffled once."""
    key = row_key(doc_id, source, text)
    return repeat_rows(docs, key, _build_plan(docs, config, key, source, text))


def _build_plan(
    docs: DataFrame, config: MixConfig, key: Column, source: str, text: str
) -> DataFrame:
    word_count = coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct(column(source).cast("string").alias("name"))
    doc_sizes = materialize(
        docs.select(
            key,
            source_key.alias("source"),
            word_count.alias("size"),
            spark_partition_id().alias("origin"),
        )
    )
    sources = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    estimated_bytes = F.sum(
        coalesce(octet_length("source.name"), lit(0)) + BYTES_PER_SOURCE
    )
    n_words, n_bytes = sources.agg(F.sum("source_size"), estimated_bytes).first()

    budget = (n_words or 0) * config.total_share
    targets = _allocate_budget(
        _assign_weights(sources, config.weights), budget, config.max_repeats
    )
    expected = coalesce(try_divide("target", "source_size"), lit(0))
    offset = (
        pmod(xxhash64(lit(config.seed), "source"), lit(10**DECIMAL_SCALE))
        / 10**DECIMAL_SCALE
    )
    rates = materialize(
        targets.withColumns(
            {
                "expected": expected.cast(DECIMAL_TYPE),
                "offset": offset.cast(DECIMAL_TYPE),
            }
        )
    )
    if (n_bytes or 0) <= MAX_BROADCAST_BYTES:
        doc_rates = doc_sizes.join(broadcast(rates), "source")
    else:
        doc_rates = salted_join(doc_sizes, rates, ["source"])

    totals = running_totals(
        doc_rates, ["source"], ["size", "key", "origin"], {"so_far": col("expected")}
    )
    end = col("so_far") + col("offset")
    return totals.withColumn(
        "copies", (floor(end) - floor(end - col("expected"))).cast("long")
    )


def _assign_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        source_keys = array(
            *(struct(lit(name).cast("string").alias("name")) for name in weights)
        )
        weight_by_source = map_from_arrays(
            source_keys, lit([float(weight) for weight in weights.values()])
        )
        return sources.withColumn(
            "weight", coalesce(weight_by_source[col("source")], lit(0.0))
        )
    numbered_sources = number_rows(
        sources, [], [asc_nulls_last("source.name")], "number"
    )
    weight_idx = ((col("number") - 1) % len(weights)).cast("int")
    return materialize(
        numbered_sources.withColumn(
            "weight", lit([float(weight) for weight in weights])[weight_idx]
        )
    )


def _allocate_budget(
    sources: DataFrame, budget: float, max_repeats: float
) -> DataFrame:
    """Allocate the budget by weight, up to each source's limit, using non-iterative water-filling.

    Sources saturate in order of limit / weight. For each source, assume all earlier ones are saturated
    and compute the level: remaining budget per unit of remaining weight. A wrong assumption always
    underestimates the level, so the maximum is the correct one.
    """
    limit = col("source_size") * float(max_repeats)
    weight = col("weight")
    active_sources = sources.filter(weight > 0)
    total_weight = active_sources.agg(F.sum(weight)).first()[0] or 0.0
    totals = running_totals(
        active_sources,
        [],
        [limit / weight, "source"],
        {"limits": limit, "weights": weight},
    )
    remaining_weight = greatest(total_weight - col("weights") + weight, weight)
    level = (
        totals.agg(F.max((budget - col("limits") + limit) / remaining_weight)).first()[
            0
        ]
        or 0.0
    )
    return sources.select(
        "source", "source_size", least(limit, level * weight).alias("target")
    )
