"""Small test corpora. All texts, people, addresses and numbers in them are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stagetrail.session import create_literal_df

SYLLABLES = "ka lo mi ren tus va sho ne pil dor é ün".split()
# Column names that the operators also use internally.
COLLIDING_COLUMN_NAMES = (
    "digest key row size node host path rule score rank part shard terms spans copies start draw "
    "_salt _range ids payload date wrapper label table bits others"
).split()


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from `rows`, adding a dummy column for each missing colliding name."""
    names = [field.split()[0] for field in schema.split(", ")]
    df = create_literal_df(
        spark, [dict(zip(names, row, strict=True)) for row in rows], schema
    )
    return df.withColumns(
        {name: lit("x") for name in COLLIDING_COLUMN_NAMES if name not in names}
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "doc_id long, text string", rows)


def make_pages_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "page_id long, url string, html string", rows)


def words(seed: object, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def make_prose(seed: object, count: int) -> str:
    """Generate `count` random words, grouped into nine-word sentences."""
    word_list = words(seed, count)
    return " ".join(
        " ".join(word_list[i : i + 9]).capitalize() + "." for i in range(0, count, 9)
    )
