"""Parse mines, oil fields, railways, ports and vessels from the map's GeoJSON layers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.functions import variants
from tapehouse.operators.payloads import explode_json_records
from tapehouse.sources.schemas import MAP_ASSETS, RAIL_HUBS, RAIL_LINES


@dataclass(frozen=True)
class SizeScale:
    """Bins a numeric property into size classes: 1 plus the number of thresholds it reaches."""

    measure: str
    if_missing: float
    thresholds: tuple[float, ...]

    def size_class(self) -> Column:
        value = variants.number("feature", f"$.properties.{self.measure}")
        size = F.coalesce(value, F.lit(self.if_missing))
        return sum(
            ((size >= threshold).cast("int") for threshold in self.thresholds), F.lit(1)
        )


@dataclass(frozen=True)
class SymbolCategories:
    """The property values that have their own map symbol, and the default for all other values."""

    trait: str
    known: tuple[str, ...]
    otherwise: str

    def category(self) -> Column:
        value = variants.text("feature", f"$.properties.{self.trait}")
        return F.when(value.isin(*self.known), value).otherwise(self.otherwise)


SIZE_SCALES = {
    "mines": SizeScale("production_tpa", 1_000, (4_000, 15_000, 1_000_000)),
    "oil_fields": SizeScale("capacity_bpd", 80_000, (150_000, 450_000)),
    "rail": SizeScale("annual_tonnage_mt", 10, (11, 21)),
    "ports": SizeScale("capacity_tpa", 5_000_000, (8_000_000, 18_000_000)),
}
SYMBOL_CATEGORIES = {
    "mines": SymbolCategories("mineral", ("gold", "copper", "coal"), "uranium"),
    "ports": SymbolCategories("type", ("border_crossing", "dry_port"), "seaport"),
}


def parse_features(payloads: DataFrame) -> DataFrame:
    """Parse the point and line features of every layer, with their [lon, lat] pairs as `points`."""
    features = explode_json_records(
        payloads, "geo_layer", variants.records("body", "features"), "feature"
    )
    geometry_type = variants.text("feature", "$.geometry.type")
    point = F.try_variant_get("feature", "$.geometry.coordinates", "array<double>")
    line = F.try_variant_get(
        "feature", "$.geometry.coordinates", "array<array<double>>"
    )
    points = F.when(
        (geometry_type == "Point") & point.isNotNull(), F.array(point)
    ).otherwise(line)
    size_class = _select_value_by_layer(
        {layer: scale.size_class() for layer, scale in SIZE_SCALES.items()}
    )
    category = _select_value_by_layer(
        {layer: symbols.category() for layer, symbols in SYMBOL_CATEGORIES.items()}
    )
    return features.withColumnRenamed("subject", "layer").select(
        "payload_id",
        "position",
        "layer",
        variants.text("feature", "$.properties.id").alias("asset_id"),
        variants.text("feature", "$.properties.name").alias("name"),
        variants.text("feature", "$.properties.ticker").alias("ticker"),
        geometry_type.alias("geometry_type"),
        points.alias("points"),
        F.when(~geometry_type.eqNullSafe("LineString"), size_class).alias("size_class"),
        category.alias("category"),
        variants.text("feature", "$.properties.type").alias("hub_type"),
        variants.text("feature", "$.properties.status").alias("status"),
        variants.number("feature", "$.properties.annual_tonnage_mt").alias(
            "annual_tonnage_mt"
        ),
    )


def markers(all_features: DataFrame) -> DataFrame:
    """Return the features with each geometry reduced to its vertex count and first vertex."""
    with_vertex_count = all_features.withColumn("vertices", F.array_size("points"))
    return _with_first_point_coordinates(with_vertex_count).select(MAP_ASSETS.names)


def rail_lines(all_features: DataFrame) -> DataFrame:
    """Return the rail layer's lines with all their coordinates."""
    lines = _filter_rail_features(all_features, "LineString")
    return lines.withColumnRenamed("points", "coordinates").select(RAIL_LINES.names)


def rail_hubs(all_features: DataFrame) -> DataFrame:
    """Return the rail layer's points with their coordinates, annual tonnage and other attributes."""
    return _with_first_point_coordinates(
        _filter_rail_features(all_features, "Point")
    ).select(RAIL_HUBS.names)


def _filter_rail_features(all_features: DataFrame, geometry_type: str) -> DataFrame:
    return all_features.filter(
        (F.col("layer") == "rail") & (F.col("geometry_type") == geometry_type)
    )


def _with_first_point_coordinates(features: DataFrame) -> DataFrame:
    first_point = F.get("points", 0)
    return features.withColumns(
        {"lon": F.get(first_point, 0), "lat": F.get(first_point, 1)}
    )


def _select_value_by_layer(values_by_layer: dict[str, Column]) -> Column:
    return F.coalesce(
        *[
            F.when(F.col("layer") == layer, value)
            for layer, value in values_by_layer.items()
        ]
    )
