"""Build a globally sorted index of archived captures with an external merge sort.

Each task sorts its input captures and materializes them as a run. The runs are then range
partitioned into partitions of bounded size, and each partition merges its slices of all runs with a
loser tree. Partitioning uses the full sort key, so even a single URL can span many partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    contains,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    spark_partition_id,
    split,
    substring,
    when,
)

from stagetrail.llm.batches import map_rows
from stagetrail.llm.expressions import or_empty, url_host, url_path
from stagetrail.session import materialize

T = TypeVar("T")

RANGE_ROWS = 50_000
SORT_KEY = ("url_key", "timestamp", "archive", "offset")


def url_key(url: Column | str) -> Column:
    """Convert a URL to a SURT-style key (`org,example)/path?a=1&b=2`) that sorts by domain.

    Strips the scheme, user info, `www.`, default port and fragment, and sorts the query parameters.
    Returns an empty string if the URL is null or has no `://`.
    """
    host = regexp_replace(url_host(url), r"^(?:.*@)?(?:www\.)?|:(?:80|443)$", "")
    path = coalesce(nullif(url_path(url), lit("")), lit("/"))
    query = nullif(regexp_extract(url, r"://[^?#]*\?([^#]*)", 1), lit(""))
    base_key = concat(array_join(reverse(split(host, r"\.")), ","), lit(")"), path)
    key = concat_ws("?", base_key, array_join(sort_array(split(query, "&")), "&"))
    return when(contains(url, lit("://")), key).otherwise("")


def index_captures(records: DataFrame, *, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Sort the output of `warc.read_records` by `SORT_KEY` and drop the payloads.

    Rows are sorted across and within partitions; `part` and `position` record that order. Every
    record is kept: those without a URL or a date get an empty key or timestamp, and sort
    first.
    """
    timestamp = substring(regexp_replace(or_empty("date"), "[^0-9]", ""), 1, 14)
    keyed = records.withColumns({"url_key": url_key("url"), "timestamp": timestamp})
    other_columns = [
        name
        for name in keyed.columns
        if name not in (*SORT_KEY, "payload", "part", "position")
    ]
    runs = materialize(
        keyed.select(*SORT_KEY, *other_columns).sortWithinPartitions(*SORT_KEY), "runs"
    )
    key_length = len(SORT_KEY)

    def merge_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        merged = loser_tree_merge(
            _split_sorted_runs((row[:key_length], row) for row in rows)
        )
        return ((*row, position) for position, (_, row) in enumerate(merged))

    ranges = runs.repartitionByRange(
        max(1, math.ceil(runs.count() / range_rows)), *SORT_KEY
    )
    merged = map_rows(ranges, merge_partition, f"{runs.schema.toDDL()}, position long")
    return merged.withColumn("part", spark_partition_id())


def capture_history(index: DataFrame, url: str) -> DataFrame:
    """Return all captures of a URL, oldest first. On a stored index, the filter prunes files."""
    return index.where(col("url_key") == url_key(lit(url))).orderBy("part", "position")


def loser_tree_merge(
    runs: Sequence[Iterable[tuple[tuple, T]]],
) -> Iterator[tuple[tuple, T]]:
    """Merge ascending runs of (key, item) with one comparison per level. The merge is stable.

    Run `r` is leaf `len(runs) + r` of a binary heap. Each internal node stores the loser of its
    comparison, so replacing the winner only repeats the comparisons from its leaf to the root.
    """
    iterators = [iter(run) for run in runs]
    num_runs = len(iterators)
    heads = [None] * len(iterators)

    def advance(run: int) -> tuple:
        """Advance a run and return its comparison key. Exhausted runs sort last."""
        heads[run] = next(iterators[run], None)
        return (True, (), run) if heads[run] is None else (False, heads[run][0], run)

    losers = [None] * num_runs
    winners = [None] * num_runs + [advance(run) for run in range(num_runs)]
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    winner = winners[1] if num_runs else (True,)
    while not winner[0]:
        yield heads[run := winner[2]]
        winner, node = advance(run), (num_runs + run) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2


def _split_sorted_runs(
    entries: Iterable[tuple[tuple, T]],
) -> list[list[tuple[tuple, T]]]:
    """Recover the sorted runs that a shuffle concatenated, splitting where the key decreases."""
    runs: list[list] = []
    for entry in entries:
        if not runs or entry[0] < runs[-1][-1][0]:
            runs.append([])
        runs[-1].append(entry)
    return runs
