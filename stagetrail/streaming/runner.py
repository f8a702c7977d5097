"""Run streaming jobs with a processing-time or available-now trigger, plus shared batch helpers."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from stagetrail.session import (
    SHUFFLE_PARTITIONS_SETTING,
    overridden,
    get_shuffle_partitions,
    transient_scratch,
)
from stagetrail.sources.batches import BatchLog
from stagetrail.sources.tables import Table

_STATE_STORE = "spark.sql.streaming.stateStore"

# State grows with every new key, so store it on disk. Session settings override these defaults.
STATE_DEFAULTS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and its sink.

    Attributes:
        rows: The streaming DataFrame. For an aggregation, each batch contains the updated groups.
        on_batch: Writes a micro-batch, given its ID. The last batch may be replayed on restart.
        checkpoint: The directory where Spark stores the query's progress and state.
        output: The job's main output table.
    """

    rows: DataFrame
    on_batch: Callable[[DataFrame, int], object]
    checkpoint: str
    output: Table | BatchLog

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from the checkpoint.

        `every` is a trigger interval such as "5 minutes". Without it, the query processes all
        available data and stops.
        """
        spark = self.rows.sparkSession
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.rows.writeStream.outputMode("update")
            .foreachBatch(self._store)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
        )
        settings = {
            name: spark.conf.get(name, value) for name, value in STATE_DEFAULTS.items()
        }
        with overridden(
            spark,
            {
                **settings,
                SHUFFLE_PARTITIONS_SETTING: str(get_shuffle_partitions(spark)),
            },
        ):
            return writer.start()

    def drain(self) -> DataFrame:
        """Process all available data and return the contents of the output table."""
        query = self.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.output.read()

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        """Call `on_batch` with adaptive query execution (AQE) re-enabled.

        Spark disables AQE for stateful operators, but those are already planned at this point.
        """
        aqe_settings = {"spark.sql.adaptive.enabled": "true"}
        with overridden(batch.sparkSession, aqe_settings), transient_scratch():
            self.on_batch(batch, batch_id)


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether the table's metadata shows that `batch_id` was committed before a restart."""
    return table.notes().get("batch_id") == batch_id


def merge_batch_aggregates(
    table: Table,
    increments: DataFrame,
    batch_id: int,
    key_cols: Sequence[str],
    aggregations: Mapping[str, str],
) -> None:
    """Merge a batch into a small table of running aggregates.

    `aggregations` maps each measure column to the name of its aggregate function. The batch ID is
    committed together with the totals, so a replayed batch is not counted twice.
    """
    if is_batch_committed(table, batch_id):
        return
    df = increments.select(*key_cols, *aggregations)
    if table.exists():
        df = df.unionByName(table.read())
    agg_exprs = (
        expr(f"{agg_func}({name}) as {name}") for name, agg_func in aggregations.items()
    )
    table.replace(df.groupBy(*key_cols).agg(*agg_exprs), notes={"batch_id": batch_id})
