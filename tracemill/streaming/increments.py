"""Incremental processing helpers. Reads of prior state, and especially shuffles, scale with the batch size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    desc,
    inline,
    row_number,
    struct,
    when,
)

from tracemill.operators.keyed import (
    last_per_key,
    null_safe_join,
    union_by_name,
    sum_per_key,
)
from tracemill.operators.skew import skew_aware_join, filter_by_matching_keys
from tracemill.scratch import materialize, materialize_and_measure
from tracemill.sources.tables import AppendTable, BucketedTable, KeyedTable
from tracemill.vocabulary import EVENT_ORDER

_MAX_IN_LIST_KEYS = 1000
# Parquet prunes pages by value for IN lists up to this size, but only by min/max range for longer lists.
_VALUES_PER_IN_LIST = 10


def commit_state_changes(
    table: AppendTable, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    """Commit a batch of a streaming aggregation and return the committed rows.

    Spark only saves aggregation state as the batch is consumed, so a replayed batch is read in full
    even if its rows are already committed.
    """
    if table.has_version(batch_id):
        batch_df.write.format("noop").mode("append").save()
    return table.commit(batch_df, batch_id)


def read_previous_rows(
    table: AppendTable, batch_id: int, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Read the rows committed before this batch whose keys appear in ``keys_df``.

    The filter on the first key is pushed down to the scan, so list the table's sort key first.
    """
    return filter_by_matching_keys(
        _filter_by_keys(table.read(before=batch_id), keys_df, keys[0]), keys_df, keys
    )


class EventHistory:
    """Stores each entity's ``latest`` few events, enough to order nearly all new ones, and all ``events`` as a fallback."""

    events_at_hand = 8

    def __init__(self, events: BucketedTable, latest: KeyedTable):
        self.events = events
        self.latest = latest

    def add(
        self, batch_df: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame | None]:
        """Commit a batch and return its events and the prior events around them (None for the first batch).

        The prior events are an entity's latest events, unless a new event precedes them all. Only then is the
        entity's bucket of the full history read, for the events from that late event's predecessor onward.
        """
        entity_keys = self.latest.keys
        new_events = materialize(batch_df)
        value_cols = [name for name in batch_df.columns if name not in entity_keys]
        self.events.commit(new_events, batch_id)
        if batch_id == 0:
            self.latest.commit(self._latest_of(new_events, value_cols), batch_id)
            return new_events, None

        sort_key = struct(*EVENT_ORDER)
        earliest = new_events.groupBy(*entity_keys).agg(
            F.min(sort_key).alias("earliest")
        )
        needs_history = (col("complete_from") > col("earliest")).eqNullSafe(True)
        entity_state, metrics = materialize_and_measure(
            null_safe_join(
                _filter_by_keys(
                    self.latest.read(before=batch_id), new_events, *entity_keys
                ),
                earliest,
                entity_keys,
            ),
            buckets=collect_set(when(needs_history, self.events.bucket())),
        )
        prior_events = entity_state.filter(~needs_history).select(
            *entity_keys, inline("events")
        )
        if metrics["buckets"]:
            late_entities = entity_state.filter(needs_history).select(
                *entity_keys, "earliest"
            )
            history = _filter_by_keys(
                self.events.read_buckets(metrics["buckets"], batch_id),
                late_entities,
                *entity_keys,
            )
            matched = skew_aware_join(
                history, late_entities, entity_keys, like=history, null_safe=True
            )
            # Events before the late event share one group, which is reduced to its last event before the shuffle.
            grouped = matched.withColumn(
                "later_seq", when(sort_key > col("earliest"), col("seq"))
            )
            historical_events = last_per_key(
                grouped, [*entity_keys, "later_seq"], EVENT_ORDER, value_cols
            ).drop("later_seq")
            prior_events = union_by_name(prior_events, materialize(historical_events))
        self.latest.commit(
            self._latest_of(union_by_name(prior_events, new_events), value_cols),
            batch_id,
        )
        return new_events, prior_events

    def _latest_of(self, events: DataFrame, value_cols: Sequence[str]) -> DataFrame:
        """Collect each entity's latest ``events`` and the sort key they are complete from (null means its full history)."""
        newest_first = Window.partitionBy(*self.latest.keys).orderBy(
            *map(desc, EVENT_ORDER)
        )
        row_num = col("place")
        max_events = self.events_at_hand
        return (
            events.withColumn("place", row_number().over(newest_first))
            .filter(row_num <= max_events)
            .groupBy(*self.latest.keys)
            .agg(
                collect_list(struct(*value_cols)).alias("events"),
                F.max(when(row_num == max_events, struct(*EVENT_ORDER))).alias(
                    "complete_from"
                ),
            )
        )


def negate_increments(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build retractions for the given increments by negating every non-key column."""
    return df.withColumns({name: -col(name) for name in df.columns if name not in keys})


def compute_running_totals(
    table: KeyedTable, batch_id: int, increments: DataFrame
) -> DataFrame:
    """Add the increments to the table's previous totals, returning only the keys that have increments."""
    increments = sum_per_key(increments, table.keys)
    if batch_id == 0:
        return increments
    increments = materialize(increments)
    previous_totals = read_previous_rows(
        table, batch_id, increments, table.keys
    ).select(*increments.columns)
    return sum_per_key(union_by_name(increments, previous_totals), table.keys)


def _filter_by_keys(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Filter the scan by the integer keys in ``keys_df``: IN lists if there are few, else a range on the first key."""
    key_rows = keys_df.select(*keys).distinct().take(_MAX_IN_LIST_KEYS + 1)
    if len(key_rows) > _MAX_IN_LIST_KEYS:
        first_key = col(keys[0])
        return df.filter(
            first_key.between(*keys_df.agg(F.min(first_key), F.max(first_key)).first())
            | first_key.isNull()
        )
    for name in keys:
        values = [
            str(value) for value in sorted({row[name] for row in key_rows} - {None})
        ]
        chunks = (
            values[start : start + _VALUES_PER_IN_LIST]
            for start in range(0, len(values), _VALUES_PER_IN_LIST)
        )
        df = df.filter(
            " OR ".join(
                [
                    f"{name} IS NULL",
                    *[f"{name} IN ({', '.join(chunk)})" for chunk in chunks],
                ]
            )
        )
    return df
