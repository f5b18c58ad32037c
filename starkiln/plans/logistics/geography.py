"""Geospatial event queries: individual locations, grid aggregates and operating zones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.operators.clustering import fit_kmeans, nearest_centre
from starkiln.plans.logistics.silver import read_events
from starkiln.sources.scratch import materialize

ZONES = 12
# In degrees. At this resolution, a global grid has about 260,000 cells.
_SEED_CELL_DEGREES = 0.5
_CENTRE_TOLERANCE = 0.02


def filter_valid_coordinates(events: DataFrame) -> DataFrame:
    """Return events with a valid latitude and longitude."""
    return events.filter(
        "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
    )


def map_grid(events: DataFrame) -> DataFrame:
    """Return one marker per one-degree grid cell and shipment status, at the mean coordinates of its events."""
    cell_columns = [
        F.floor(axis).cast("int").alias(f"cell_{axis}")
        for axis in ("latitude", "longitude")
    ]
    return (
        filter_valid_coordinates(events)
        .groupBy(*cell_columns, "shipment_status")
        .agg(
            F.count("*").alias("events"),
            F.count_if("logistics_delay").alias("delayed_events"),
            F.avg("latitude").alias("mean_latitude"),
            F.avg("longitude").alias("mean_longitude"),
        )
    )


def cluster_operating_zones(events: DataFrame, num_zones: int = ZONES) -> DataFrame:
    """Cluster locations with k-means, using Euclidean distance in degrees. Zones are numbered from south to north."""
    points = materialize(
        filter_valid_coordinates(events).select(
            "latitude", "longitude", "logistics_delay"
        )
    )
    centroids = fit_kmeans(
        points,
        "latitude",
        "longitude",
        num_zones,
        _SEED_CELL_DEGREES,
        _CENTRE_TOLERANCE,
    )
    counts = points.groupBy(
        nearest_centre("latitude", "longitude", centroids).alias("zone")
    ).agg(
        F.count("*").alias("events"),
        F.count_if("logistics_delay").alias("delayed_events"),
    )
    zone_centroid = F.lit([list(centroid) for centroid in centroids]).cast(
        "array<array<double>>"
    )[F.col("zone")]
    return counts.select(
        (F.col("zone") + 1).alias("zone_no"),
        zone_centroid[0].alias("center_latitude"),
        zone_centroid[1].alias("center_longitude"),
        "events",
        "delayed_events",
    )


def event_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and shipment status of each event with valid coordinates."""
    return filter_valid_coordinates(read_events(spark, data_dir)).select(
        "row_id", "latitude", "longitude", "shipment_status"
    )


def event_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events into one map marker per grid cell and shipment status."""
    return map_grid(read_events(spark, data_dir))


def event_location_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster events into twelve operating zones and return event and delay counts for each."""
    return cluster_operating_zones(read_events(spark, data_dir))
