"""Input tables and their explicit schemas. Schema inference is never used.

An input folder holds one Parquet file or folder per table, named `<table>.parquet`.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stagetrail.sources.feeds import Feed

BATCH_FILES_SETTING = "spark.stagetrail.maxBatchFiles"
MAX_BATCH_FILES = 1000

APPLICATION_FIELDS = (
    "application_id string, applicant_id string, product_type string, channel string, "
    "requested_amount decimal(18,3), created_at timestamp_ntz, attributes string"
)
EVENT_FIELDS = (
    "event_id string, application_id string, status string, status_at timestamp_ntz, "
    "decision_outcome string, decline_reason_code string, event_source string"
)
PRODUCT_FIELDS = (
    "product_type string, product_name string, product_category string, "
    "min_amount bigint, max_amount bigint, is_active boolean"
)


@dataclass(frozen=True)
class InputTable:
    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        return f"{data_dir.rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def watch(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table's existing and newly arriving files as a streaming DataFrame."""
        max_files = spark.conf.get(BATCH_FILES_SETTING, str(MAX_BATCH_FILES))
        reader = spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", max_files
        )
        # The streaming file source rejects a single file path but accepts a glob that matches it.
        return reader.parquet(f"{data_dir.rstrip('/')}/{{{self.name}}}.parquet")


APPLICATIONS = InputTable(
    "raw_applications", f"{APPLICATION_FIELDS}, loaded_at timestamp_ntz"
)
STATUS_EVENTS = InputTable(
    "raw_status_events", f"{EVENT_FIELDS}, loaded_at timestamp_ntz"
)
PRODUCTS = InputTable("raw_products", PRODUCT_FIELDS)
VETTED_APPLICATIONS = InputTable("vetted_applications", APPLICATIONS.schema)
VETTED_EVENTS = InputTable("vetted_status_events", STATUS_EVENTS.schema)
CORRECTIONS = InputTable(
    "application_corrections",
    f"correction_id bigint, {APPLICATION_FIELDS}, corrected_at timestamp_ntz",
)
MESSAGES = InputTable(
    "status_messages", "message_id bigint, published_at timestamp_ntz, payload string"
)
EXPORT_LINES = InputTable(
    "export_lines",
    "line_id bigint, target_table string, file_name string, line_no bigint, line_text string",
)

# Non-lending tables that the funnel model and the volume check also run on.
WEB_EVENTS = InputTable(
    "events", "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string"
)
ORDERS = InputTable("orders", "o_orderdate timestamp_ntz")
ORDER_LINES = InputTable("lineitem", "l_shipdate timestamp_ntz")


@dataclass(frozen=True)
class RawTables:
    """The three input DataFrames of a build, which can come from any source.

    Attributes:
        product_rank: The raw product column used to deduplicate products that have the same type
            after cleaning. The row with the lowest value is kept.
        cutoff: If set, applications and events loaded at or after this time are excluded.
    """

    applications: DataFrame
    events: DataFrame
    products: DataFrame
    product_rank: str = "product_type"
    cutoff: datetime | None = None

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> RawTables:
        return cls(
            APPLICATIONS.read(spark, data_dir),
            STATUS_EVENTS.read(spark, data_dir),
            PRODUCTS.read(spark, data_dir),
        )

    def as_loaded_by(self, cutoff: datetime | None) -> RawTables:
        """Return the inputs as of `cutoff`, for backfills and reproducing past runs."""
        return replace(self, cutoff=cutoff)

    @property
    def application_feed(self) -> Feed:
        return Feed(self.applications, self.cutoff)

    @property
    def event_feed(self) -> Feed:
        return Feed(self.events, self.cutoff)
