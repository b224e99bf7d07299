"""Weighted source mixing by Sainte-Laguë apportionment, using only DataFrame functions.

The mix consists of fixed-size word blocks. Blocks (seats) are allocated to sources (parties) by the highest
quotient, target / (2 * allocated blocks + 1). Increasing the total (house size) never reduces an allocation, so
apportioning cumulative shard sizes gives every shard integer quotas without accumulating rounding errors.

Each source's documents are shuffled by seed and read cyclically from a seeded starting block, wrapping around
until its quotas are met. No word is repeated until all other words in that source have been used.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tracemill.llm.corpus import (
    doc_id,
    read_table,
    row_key,
    text_or_empty,
    with_offsets,
)
from tracemill.operators.skew import skew_aware_join
from tracemill.operators.timeline import KeyAggregate, RowNumber, RunningSum, annotate
from tracemill.scratch import materialize_and_measure, stored_rows

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str, float] | Sequence[float] = (5, 2, 1),
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 32,
    shards: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Plan a mix of ``share`` times the corpus word count, sampling each ``source`` in proportion to its weight.

    ``weights`` is a mapping by source (default 0) or a sequence cycled over the sources in code point order.
    Each source is read at most ``max_epochs`` times, and any shortfall is redistributed by weight.

    Returns one row per input row: ``doc_id``, ``row_key``, ``source``, ``size`` in words, the source's
    ``source_size`` and ``target``, the number of words sampled (``taken``) and the sampled ``spans``.
    Each span assigns ``length`` words from word offset ``start`` to a ``shard``. Each source's sampled
    word count is within about one block of its target, and the plan is deterministic for a given seed.

    A null source is treated as a separate source and sorts last. Null or blank texts have no words and are
    not sampled. Null ids and duplicate rows are processed normally, and empty input returns no rows. Texts
    are counted in full regardless of length and may span several shards. Other columns are ignored.
    """
    word_count = regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("long")
    doc_sizes_df, corpus_stats = materialize_and_measure(
        documents.select(
            doc_id(), row_key(), col("source").cast("string"), word_count.alias("size")
        ),
        words=F.sum("size"),
    )
    sources_df = doc_sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources_df, mix_stats = materialize_and_measure(
        _with_targets(
            _with_weights(sources_df, weights),
            share * (corpus_stats["words"] or 0),
            max_epochs,
        ),
        words=F.sum("target"),
    )
    n_blocks = round(round(mix_stats["words"] or 0) / block_words)
    parties_df = sources_df.select(
        "party", "target", ceil(col("supply") / block_words).alias("most_seats")
    )
    allocations_df = apportion(
        parties_df, [n_blocks * (shard + 1) // shards for shard in range(shards)]
    )
    quotas_df = allocations_df.groupBy("party").agg(
        sort_array(collect_list("seats")).alias("blocks_so_far")
    )

    shard_ends = transform(
        "blocks_so_far", lambda count: least(count * block_words, col("supply"))
    )
    first_block = pmod(
        xxhash64(lit(seed), "source"), floor(col("source_size") / block_words) + 1
    )
    source_plans_df = sources_df.join(quotas_df, "party").select(
        "source",
        "party",
        "source_size",
        "target",
        array_prepend(shard_ends, lit(0).cast("long")).alias("bounds"),
        (first_block * block_words).alias("first_word"),
    )
    doc_plans_df = skew_aware_join(
        doc_sizes_df, source_plans_df, ["source"], like=doc_sizes_df, null_safe=True
    )
    doc_offsets_df = with_offsets(
        doc_plans_df, "party", ["row_key"], col("size"), stored_rows(doc_sizes_df), seed
    )
    sampled_words = aggregate(
        "spans.length", lit(0).cast("long"), lambda total, length: total + length
    )
    return doc_offsets_df.withColumn(
        "spans", _compute_shard_spans(max_epochs, shards)
    ).select(
        "doc_id",
        "row_key",
        "source",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "spans",
    )


def apportion(parties_df: DataFrame, house_sizes: Sequence[int]) -> DataFrame:
    """Allocate ``seats`` by the Sainte-Laguë method per ``party`` and ``house`` (an index into ``house_sizes``).

    ``parties_df`` has ``party``, its votes as ``target`` and a cap, ``most_seats``, which must cover its
    proportional share. Ties go to the lower party id. With n parties, the cutoff quotient corresponds to an
    exactly proportional allocation for a house size within n / 2 seats of the actual one. Seats below that
    range are guaranteed, so only the few quotients within it are generated and ranked.
    """
    parties_df, totals = materialize_and_measure(parties_df, votes=F.sum("target"))
    vote_share = col("target") / (totals["votes"] or 1.0)
    margin = stored_rows(parties_df) / 2
    min_seats = greatest(floor(vote_share * (col("house_size") - margin)), lit(0))
    max_seats = least(ceil(vote_share * (col("house_size") + margin)), "most_seats")
    is_contested = col("seat") >= min_seats
    candidates_df = (
        parties_df.select(
            "*", posexplode(lit(list(house_sizes))).alias("house", "house_size")
        )
        .withColumn(
            "seat", explode(sequence(min_seats - 1, greatest(min_seats, max_seats) - 1))
        )
        .withColumns(
            {
                "contested": is_contested,
                "rank": -col("target") / (2 * col("seat") + 1),
                "seats": when(is_contested, 1).otherwise(min_seats),
            }
        )
    )
    ranked_df = annotate(
        candidates_df,
        ["house"],
        ["contested", "rank", "party"],
        filled=RunningSum("seats"),
    )
    allocated_seats = when(col("filled") <= col("house_size"), col("seats")).otherwise(
        0
    )
    return ranked_df.groupBy("party", "house").agg(
        F.sum(allocated_seats).alias("seats")
    )


def _with_weights(
    sources_df: DataFrame, weights: Mapping[str, float] | Sequence[float]
) -> DataFrame:
    """Add a one-based ``party`` id and a ``weight`` to each source."""
    sources_df = sources_df.withColumn("unnamed", isnull("source"))
    if isinstance(weights, Mapping):
        weight = map_from_arrays(
            lit(list(weights)), lit(list(map(float, weights.values())))
        )[col("source")]
    else:
        weight = get(
            lit(list(map(float, weights))),
            ((col("party") - 1) % len(weights)).cast("int"),
        )
    numbered_df = annotate(sources_df, [], ["unnamed", "source"], party=RowNumber())
    return numbered_df.withColumn("weight", coalesce(weight, lit(0.0)))


def _with_targets(
    sources_df: DataFrame, word_budget: float, max_epochs: int
) -> DataFrame:
    """Add each source's available word count, ``supply``, and its ``target`` allocation from ``word_budget``.

    Uses water-filling: sources are exhausted in order of supply per unit weight. Assuming each prefix in turn is
    exhausted gives the words per unit weight the rest must supply, and the fill level is the maximum of these.
    """
    supply = col("source_size") * max_epochs
    weight = col("weight")
    running_totals_df = annotate(
        sources_df.withColumn(
            "dry_at", coalesce(try_divide(supply, weight), lit(float("inf")))
        ),
        [],
        ["dry_at", "party"],
        supply_so_far=RunningSum(supply),
        weight_so_far=RunningSum(weight),
        all_weight=KeyAggregate(weight),
    )
    remaining_words = word_budget - (col("supply_so_far") - supply)
    fill_level = when(
        weight > 0,
        remaining_words / (col("all_weight") - col("weight_so_far") + weight),
    )
    with_level_df = annotate(
        running_totals_df, [], ["party"], level=KeyAggregate(fill_level, F.max)
    )
    target = least(supply.cast("double"), coalesce(col("level") * weight, lit(0.0)))
    return with_level_df.select(
        "source", "party", "source_size", supply.alias("supply"), target.alias("target")
    )


def _compute_shard_spans(max_epochs: int, shards: int) -> Column:
    """Return the spans where a document overlaps each shard's word range, for every epoch over its source."""
    doc_size = col("size")
    source_size = col("source_size")
    bounds = col("bounds")

    def build_epoch_spans(doc_start: Column) -> Column:
        def build_span(shard: Column) -> Column:
            start = greatest(doc_start, bounds[shard])
            end = least(doc_start + doc_size, bounds[shard + 1])
            return struct(
                shard.alias("shard"),
                (start - doc_start).alias("start"),
                (end - start).alias("length"),
            )

        return F.filter(
            transform(sequence(lit(0), lit(shards - 1)), build_span),
            lambda span: span["length"] > 0,
        )

    # Include epoch -1: if the first block begins mid-document, that document starts at a negative offset.
    relative_offset = pmod(
        col("offset") - col("first_word"), greatest(source_size, lit(1))
    )
    doc_starts = array(
        *[relative_offset + epoch * source_size for epoch in range(-1, max_epochs)]
    )
    overlapping_starts = F.filter(
        doc_starts,
        lambda doc_start: (doc_start + doc_size > 0) & (doc_start < bounds[shards]),
    )
    return flatten(transform(overlapping_starts, build_epoch_spans))


def query_source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the sampled word count of every document, cycling weights 5, 2 and 1 over the sources."""
    plan_df = mix_sources(read_table(spark, corpus_dir))
    return plan_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        size("spans").alias("n_spans"),
    )
