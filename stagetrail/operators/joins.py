"""Skew-tolerant joins for data in which one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby, takewhile
from operator import itemgetter
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from stagetrail.functions.text import quoted
from stagetrail.session import materialize

BROADCAST_SETTING = "spark.stagetrail.maxBroadcastBytes"
MAX_BROADCAST_BYTES = 64 * 2**20
NUM_SALTS = 1024
MAX_RANGES = 64

_PREFIX_LENGTHS = 8
_BYTES_PER_ROW = 32
_BYTES_PER_FIELD = 16


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the left side's join keys."""
    aliases = {name: f"_right_{name}" for name in on}
    condition = " and ".join(f"{name} <=> {alias}" for name, alias in aliases.items())
    return left.join(right.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check if a flat DataFrame's estimated uncompressed size is within the broadcast limit."""
    return df.select(_fits_broadcast_expr(df)).first()[0]


@dataclass(frozen=True)
class Lookup:
    """A table with one row per `key`, and whether it is small enough to broadcast."""

    table: DataFrame
    key: str
    is_small: bool

    @classmethod
    def measured(cls, table: DataFrame, key: str) -> Lookup:
        return cls(table, key, fits_broadcast(table))

    def attach(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Left-join the lookup table to `df`, in which any join key may be hot.

        Falls back to a salted join if the table is too large to broadcast. A lookup row is
        replicated only for the salts that occur with its key, so ordinary keys do not fan out. The
        salt is a hash of the `spread_by` column, so it is deterministic across task retries.
        """
        if self.is_small:
            return df.join(broadcast(self.table), self.key, "left")
        salted = df.withColumn(
            "_salt", expr(f"pmod(xxhash64({spread_by}), {NUM_SALTS})")
        )
        salted_lookup = (
            salted.select(self.key, "_salt").distinct().join(self.table, self.key)
        )
        return salted.join(salted_lookup, [self.key, "_salt"], "left").drop("_salt")


@dataclass(frozen=True)
class KeySet:
    """The keys that a run must process.

    Attributes:
        is_small: Whether the key set is small enough to broadcast.
        in_range: A predicate over a few ranges that cover the keys. Unlike a join, it is pushed
            down to the scan and skips files outside those ranges. One old key among new ones adds
            one file to the scan.
    """

    keys: DataFrame
    is_small: bool
    in_range: Column

    @classmethod
    def of(cls, keys: DataFrame) -> KeySet:
        """Materialize the distinct non-null keys so that they are computed only once."""
        return cls.measured(materialize(keys.dropna().distinct(), "keys"))

    @classmethod
    def measured(cls, keys: DataFrame) -> KeySet:
        """Build from `keys` as is. They should be cheap to read and have few duplicates."""
        leading_col = col(keys.columns[0])
        aggregates = _fits_broadcast_expr(keys), F.min(leading_col), F.max(leading_col)
        can_broadcast, min_key, max_key = keys.select(*aggregates).first()
        in_range = leading_col.between(min_key, max_key)
        if isinstance(min_key, str) and min_key != max_key:
            in_range &= _build_prefix_filter(
                keys, len(commonprefix([min_key, max_key]))
            )
        return cls(keys, can_broadcast, in_range)

    def keep(self, df: DataFrame) -> DataFrame:
        """Filter `df` to these keys with a semi join. Assumes few rows per key."""
        keys = broadcast(self.keys) if self.is_small else self.keys
        return df.where(self.in_range).join(keys, self.keys.columns, "left_semi")

    def summarize(
        self, df: DataFrame, agg_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Aggregate the matching rows of `df` per key with `agg_fn`. Any key may be hot.

        A small key set is broadcast to filter during the scan. Joining a large one would shuffle
        all rows of a hot key to one task, so `df` is then aggregated first and filtered afterwards.
        """
        if self.is_small:
            return agg_fn(self.keep(df))
        return self.keep(agg_fn(df.where(self.in_range)))


class AllKeys:
    """A `KeySet` replacement that applies no filter, for runs that process every key."""

    def keep(self, df: DataFrame) -> DataFrame:
        return df

    def summarize(
        self, df: DataFrame, agg_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        return agg_fn(df)


Scope = KeySet | AllKeys


def _build_prefix_filter(keys: DataFrame, common_length: int) -> Column:
    """Build a key prefix filter using the longest length with at most `MAX_RANGES` prefixes."""
    key_col = keys.columns[0]
    lengths = f"explode(sequence({common_length}, {common_length + _PREFIX_LENGTHS - 1})) as _length"
    prefixes = keys.selectExpr(key_col, lengths).selectExpr(
        "_length", f"left({key_col}, _length)"
    )
    # The limit can only truncate a length that has too many prefixes anyway.
    shortest = (
        prefixes.distinct().orderBy("_length").take(_PREFIX_LENGTHS * MAX_RANGES + 1)
    )
    by_length = (
        [prefix for _, prefix in group] for _, group in groupby(shortest, itemgetter(0))
    )
    *_, longest = takewhile(lambda group: len(group) <= MAX_RANGES, by_length)
    return expr(
        " or ".join(f"startswith({key_col}, {quoted(prefix)})" for prefix in longest)
    )


def _fits_broadcast_expr(df: DataFrame) -> Column:
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(MAX_BROADCAST_BYTES))
    )
    fixed_bytes = _BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns)
    string_sizes = [
        f"nvl(octet_length({name}), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    return expr(
        f"nvl(sum({' + '.join([f'{fixed_bytes}L', *string_sizes])}), 0) <= {max_bytes}"
    )
