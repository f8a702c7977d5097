"""Extend a stored event log from the message bus and keep its funnel table in sync."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from stagetrail.operators.funnel import combine_states, funnel_state
from stagetrail.operators.joins import KeySet
from stagetrail.operators.staging import clean_events, deduplicate_by_rank
from stagetrail.plans.refresh import MERGE_KEY
from stagetrail.session import materialize, run_concurrently
from stagetrail.sources.messages import (
    PAYLOAD_FIELDS,
    get_accepted_events,
    dead_letters,
    parse_messages,
)
from stagetrail.sources.tables import DELETE_MARKER
from stagetrail.sources.warehouse import Warehouse
from stagetrail.streaming.runner import StreamJob


class ContinuedLog:
    """An event log snapshot, the events streamed in since, and the funnel table built from both.

    The snapshot is stored separately so it is never rewritten. Streamed events are deduplicated by
    keeping the lowest `message_id`: a late message with a lower ID replaces the stored event.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._copied = warehouse.table("raw", "copied_events")
        self._added = warehouse.table("raw", "added_events")
        self.funnel = warehouse.table("live", "live_funnel_stages")
        self.dead_letters = warehouse.log("continuation_dead_letters")

    def begin_with(self, raw_events: DataFrame) -> ContinuedLog:
        """Snapshot the event log and build its funnel table, unless both already exist."""
        if not (self._copied.exists() and self.funnel.exists()):
            run_concurrently(
                self._warehouse.spark,
                partial(self._copied.replace, raw_events),
                partial(
                    self.funnel.replace,
                    funnel_state(clean_events(raw_events)),
                    order_by=MERGE_KEY,
                ),
            )
        return self

    def read(self) -> DataFrame:
        """Return the full raw event log: the snapshot plus streamed events."""
        snapshot_df = self._copied.read()
        if not self._added.exists():
            return snapshot_df
        return snapshot_df.union(self._added.read().select(*snapshot_df.columns))

    def follow(self, messages: DataFrame) -> StreamJob:
        """Return a streaming job that ingests new events and upserts the affected applications."""
        checkpoint = self._warehouse.checkpoint("live_funnel_stages")
        return StreamJob(parse_messages(messages), self._take, checkpoint, self.funnel)

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. The log commits last so a retry still sees its events as new."""
        parsed_df = materialize(batch_df, "messages")
        self.dead_letters.append(dead_letters(parsed_df), batch_id)
        new_events = materialize(self._news(get_accepted_events(parsed_df)), "bus-news")
        if self.funnel.notes().get("batch_id") != batch_id:
            is_append_only = new_events.where("displaced_id is not null").isEmpty()
            changes_df = (
                self._folded_in(new_events)
                if is_append_only
                else self._recomputed(new_events)
            )
            self.funnel.merge(changes_df, MERGE_KEY, notes={"batch_id": batch_id})
        self._added.merge(
            new_events.drop("displaced_id", "is_known"),
            ["event_id"],
            is_read_by_key=True,
        )

    def _news(self, events: DataFrame) -> DataFrame:
        """Return events that are not in the log, or are stored with a higher `message_id`.

        `is_known` is true if the stored event has the same payload. If the payload differs,
        `displaced_id` holds the stored event's application ID.
        """
        event_ids = KeySet.of(events.select("event_id"))
        snapshot_ids = event_ids.summarize(
            self._copied.read(), lambda df: df.select("event_id").distinct()
        )
        streamed_df = events.where("false")
        if self._added.exists():
            streamed_df = self._added.read_keys(event_ids.keep)
        payload_sql = f"struct({', '.join(PAYLOAD_FIELDS)})"
        existing_df = streamed_df.selectExpr(
            "event_id", "message_id as rival_message", f"{payload_sql} as rival"
        )
        return (
            deduplicate_by_rank(events, "event_id", "message_id")
            .join(snapshot_ids, "event_id", "left_anti")
            .join(existing_df, "event_id", "left")
            .where("rival_message is null or message_id < rival_message")
            .withColumn(
                "displaced_id", expr(f"nullif(rival, {payload_sql}).application_id")
            )
            .withColumn("is_known", expr(f"rival <=> {payload_sql}"))
            .drop("rival_message", "rival")
        )

    def _folded_in(self, new_events: DataFrame) -> DataFrame:
        """Combine stored funnel states with new events, without rescanning the event history."""
        events = clean_events(new_events.where("not is_known"))
        stored_states = self.funnel.read_keys(KeySet.of(events.select(*MERGE_KEY)).keep)
        return combine_states(funnel_state(events).unionByName(stored_states))

    def _recomputed(self, new_events: DataFrame) -> DataFrame:
        """Recompute affected applications from the log, as aggregated events cannot be retracted.

        Applications with no remaining events are marked for deletion.
        """
        snapshot_df = self._copied.read()
        unchanged_df = self._added.read().join(new_events, "event_id", "left_anti")
        event_log = snapshot_df.union(unchanged_df.select(*snapshot_df.columns)).union(
            new_events.select(*snapshot_df.columns)
        )
        affected_ids = KeySet.of(
            new_events.selectExpr(
                "explode(array(application_id, displaced_id)) as application_id"
            )
        )
        states = affected_ids.summarize(
            clean_events(event_log), funnel_state
        ).withColumn(DELETE_MARKER, lit(False))
        return affected_ids.keys.join(states, MERGE_KEY, "left").fillna(
            {DELETE_MARKER: True}
        )
