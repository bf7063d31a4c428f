"""Flights, vessels and fixed assets for the map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapehouse.operators import assets, search, traffic
from tapehouse.plans import maps
from tapehouse.queries.views import Views
from tapehouse.sources.files import create_scratch_folder
from tapehouse.sources.lakehouse import Lakehouse


def flights_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the positions of airborne flights over the region into typed columns."""
    return traffic.parse_flights(Views(spark, data_dir)["raw_payloads"])


def flight_state_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the second flight provider's state vectors into named columns."""
    return traffic.state_vectors(Views(spark, data_dir)["raw_payloads"])


def vessels_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize vessel positions to a common schema."""
    return traffic.parse_vessels(Views(spark, data_dir)["raw_payloads"])


def flight_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the airline, emergency flag, climb trend and freshness of each flight position."""
    views = Views(spark, data_dir)
    return traffic.derive_flight_statuses(
        traffic.parse_flights(views["raw_payloads"]), views["lookups"]
    )


def flights_geojson_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each aircraft poll as a GeoJSON layer."""
    output_dir = (create_scratch_folder(spark) / "flights").path
    return maps.export_flights(Views(spark, data_dir)["raw_payloads"], output_dir).rows


def map_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features of all map layers, with size classes and categories."""
    lake = Lakehouse.temporary(spark)
    maps.publish_layers(lake, Views(spark, data_dir)["raw_payloads"])
    return lake.map_assets.read()


def rail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rail layer's lines with all their coordinates, excluding hubs."""
    return assets.rail_lines(
        assets.parse_features(Views(spark, data_dir)["raw_payloads"])
    )


def rail_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rail layer's hubs with their coordinates, annual tonnage and details."""
    return assets.rail_hubs(
        assets.parse_features(Views(spark, data_dir)["raw_payloads"])
    )


def asset_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest articles about the owner of each map asset."""
    views = Views(spark, data_dir)
    return search.get_articles_for_assets(
        assets.parse_features(views["raw_payloads"]), views.articles()
    )
