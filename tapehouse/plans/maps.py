"""Map jobs: publish the asset layers and export aircraft polls as GeoJSON."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.operators import assets, traffic
from tapehouse.parallel import run_in_parallel
from tapehouse.plans.outcome import JobResult, finish_job
from tapehouse.sources.files import (
    JSON_READ_OPTIONS,
    JSON_TIMESTAMP_FORMAT,
    checkpoint_to_storage,
)
from tapehouse.sources.lakehouse import Lakehouse
from tapehouse.sources.tables import observe_metrics


def publish_layers(lake: Lakehouse, payloads: DataFrame) -> JobResult:
    """Write all assets as markers, and the rail lines and hubs with their full coordinates."""
    features = checkpoint_to_storage(assets.parse_features(payloads))
    layers = {
        "assets": (lake.map_assets, assets.markers),
        "rail_lines": (lake.rail_lines, assets.rail_lines),
        "rail_hubs": (lake.rail_hubs, assets.rail_hubs),
    }

    def publish_layer(name: str) -> int:
        table, build_layer = layers[name]
        return table.replace(build_layer(features))["rows"]

    return finish_job("map layers", run_in_parallel(lake.spark, layers, publish_layer))


def export_flights(payloads: DataFrame, output_path: str) -> JobResult:
    """Write one GeoJSON document per aircraft poll as JSON Lines. `output_path` must not exist.

    The result rows are the documents read back from the output.
    """
    feature_collections = traffic.build_flight_feature_collections(payloads)
    observed_df, observation = observe_metrics(feature_collections)
    observed_df.write.json(output_path, timestampFormat=JSON_TIMESTAMP_FORMAT)
    exported_df = payloads.sparkSession.read.options(**JSON_READ_OPTIONS).json(
        output_path, feature_collections.schema, timestampFormat=JSON_TIMESTAMP_FORMAT
    )
    documents = exported_df.select(
        "payload_id",
        "fetched_at",
        F.size("features").alias("features"),
        F.to_json(F.struct("type", "features")).alias("geojson"),
    )
    return finish_job("flight export", observation.get, documents)
