"""Truck event schema, source tables and layers of the logistics warehouse."""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType, StructField

from starkiln.sources.layers import Layer
from starkiln.sources.scratch import create_scratch_dir
from starkiln.sources.tables import SourceTable

# Event columns, keyed by their header names in the source files.
EVENT_LAYOUT = {
    "Timestamp": StructField("event_time", StringType()),
    "Asset_ID": StructField("asset_id", StringType()),
    "Latitude": StructField("latitude", DoubleType()),
    "Longitude": StructField("longitude", DoubleType()),
    "Inventory_Level": StructField("inventory_level", LongType()),
    "Shipment_Status": StructField("shipment_status", StringType()),
    "Temperature": StructField("temperature", DoubleType()),
    "Humidity": StructField("humidity", DoubleType()),
    "Traffic_Status": StructField("traffic_status", StringType()),
    "Waiting_Time": StructField("waiting_time", LongType()),
    "User_Transaction_Amount": StructField("user_transaction_amount", DoubleType()),
    "User_Purchase_Frequency": StructField("user_purchase_frequency", LongType()),
    "Logistics_Delay_Reason": StructField("logistics_delay_reason", StringType()),
    "Asset_Utilization": StructField("asset_utilization", DoubleType()),
    "Demand_Forecast": StructField("demand_forecast", LongType()),
    "Logistics_Delay": StructField("logistics_delay", LongType()),
}
HEADER_NAMES = {column.name: header for header, column in EVENT_LAYOUT.items()}
EVENT_COLUMNS = tuple(HEADER_NAMES)

CATEGORIES = ("asset_id", "shipment_status", "traffic_status", "logistics_delay_reason")
METRICS = (
    "latitude",
    "longitude",
    "inventory_level",
    "temperature",
    "humidity",
    "waiting_time",
    "user_transaction_amount",
    "user_purchase_frequency",
    "asset_utilization",
    "demand_forecast",
)

# The timestamp comes first because Spark sorts on an 8-byte key prefix, which is nearly identical across truck IDs.
EVENT_KEY = ("event_time", "asset_id")
LOAD_ORDER = ("ingested_at", "row_id")
BRONZE_COLUMNS = ("row_id", *EVENT_COLUMNS, "source_file", "ingested_at")

# Partition column for stored events: the event month as a yyyyMM integer (e.g. 202403), or 0 for a null timestamp.
EVENT_MONTH = "event_month"

MISMATCH_FLAG = "dq_delay_reason_mismatch"
OUTLIER_PREFIX = "dq_outlier_"
OUTLIER_FLAGS = tuple(OUTLIER_PREFIX + metric for metric in METRICS)

_EVENT_DDL = ", ".join(
    f"{column.name} {column.dataType.simpleString()}"
    for column in EVENT_LAYOUT.values()
)

SHIPMENT_EVENTS = SourceTable(
    "shipment_events",
    f"row_id bigint, {_EVENT_DDL}, source_file string, ingested_at string",
)
LANDING_LINES = SourceTable(
    "landing_lines", "line_id bigint, file_name string, line_text string"
)
DASHBOARD_VIEWS = SourceTable(
    "dashboard_views",
    "view_id bigint, view_name string, asset_filter array<string>, status_filter array<string>,"
    " year_filter array<int>, month_filter array<int>",
)


@dataclass(frozen=True)
class Warehouse:
    """The root folder containing all logistics layers."""

    spark: SparkSession
    folder: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        return cls(spark, create_scratch_dir(spark, "logistics"))

    @property
    def bronze(self) -> Layer:
        return Layer(self.spark, f"{self.folder}/bronze", "bronze")

    @property
    def silver(self) -> Layer:
        return Layer(self.spark, f"{self.folder}/silver", "silver")

    @property
    def gold(self) -> Layer:
        return Layer(self.spark, f"{self.folder}/gold", "gold")

    @property
    def dashboard(self) -> Layer:
        return Layer(self.spark, f"{self.folder}/dashboard", "dashboard")

    @property
    def quality_report_file(self) -> str:
        return f"{self.silver.folder}/dq_report.csv"
