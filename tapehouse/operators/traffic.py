"""Parse and track aircraft and vessel positions from polled provider payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.functions import variants
from tapehouse.functions.evaluation import evaluate_once
from tapehouse.functions.numbers import bucketize, null_if_zero
from tapehouse.functions.text import WHITESPACE, null_if_empty, empty_if_null, strip
from tapehouse.operators.lookups import labels
from tapehouse.operators.payloads import explode_json_records, filter_by_kind
from tapehouse.operators.ranking import collect_in_order

# Bounding box for displayed flights, in degrees north and east.
LATITUDE_RANGE = (40, 56)
LONGITUDE_RANGE = (48, 88)
METRES_PER_FOOT = 0.3048
# Transponder codes for hijacking, radio failure and general emergency.
EMERGENCY_SQUAWKS = ("7500", "7600", "7700")
LEVEL_FLIGHT_THRESHOLD_FPM = 200
LIVE_THRESHOLD_SECONDS = 60
# Position age labels, keyed by exclusive upper bound in seconds.
FRESHNESS_BUCKETS = {15: "just_now", 90: "seconds", 3600: "minutes"}
TRACK_STATUS_BUCKETS = {LIVE_THRESHOLD_SECONDS: "live", 3600: "recent"}
# Callsign prefix of the only publicly listed carrier.
LISTED_CARRIER_PREFIX = "KC"

_OBSERVATION_COLUMNS = ["payload_id", "position", "fetched_at"]


def parse_flights(payloads: DataFrame) -> DataFrame:
    """Parse airborne flights within the bounding box from aircraft polls. Supports streaming."""

    def get_number(field: str) -> Column:
        return variants.number("craft", f"$.{field}")

    def get_text(field: str) -> Column:
        return variants.text("craft", f"$.{field}")

    aircraft = explode_json_records(
        payloads, "aircraft", variants.records("body", "ac"), "craft"
    )
    position_fix = F.struct(
        *[get_number(field).alias(field) for field in ("lat", "lon", "alt_baro")]
    )
    airborne = aircraft.withColumn("fix", evaluate_once(position_fix)).filter(
        F.col("fix.lat").between(*LATITUDE_RANGE)
        & F.col("fix.lon").between(*LONGITUDE_RANGE)
        & F.isnotnull("fix.alt_baro")
    )
    return airborne.select(
        *_OBSERVATION_COLUMNS,
        empty_if_null(get_text("hex")).alias("icao"),
        empty_if_null(strip(get_text("flight"))).alias("callsign"),
        "fix.lat",
        "fix.lon",
        F.floor(F.col("fix.alt_baro") * METRES_PER_FOOT + 0.5)
        .try_cast("int")
        .alias("alt"),
        get_number("gs").alias("speed"),
        get_number("track").alias("heading"),
        get_text("r").alias("reg"),
        _title_case(null_if_empty(get_text("desc"))).alias("aircraft"),
        get_text("t").alias("type_code"),
        get_number("baro_rate").alias("vert_rate"),
        get_number("seen_pos").alias("seen_pos"),
        get_text("squawk").alias("squawk"),
    )


def state_vectors(payloads: DataFrame) -> DataFrame:
    """Parse the second provider's state arrays into columns, dropping rows without coordinates."""
    states = explode_json_records(
        payloads, "state_vectors", variants.records("body", "states"), "state"
    )
    field_indexes = {"lat": 6, "lon": 5, "alt": 7, "speed": 9, "heading": 10}
    return states.select(
        *_OBSERVATION_COLUMNS,
        variants.text("state", "$[0]").alias("icao"),
        empty_if_null(strip(variants.text("state", "$[1]"))).alias("callsign"),
        *[
            variants.number("state", f"$[{index}]").alias(name)
            for name, index in field_indexes.items()
        ],
    ).dropna(subset=["lat", "lon"])


def parse_vessels(payloads: DataFrame) -> DataFrame:
    """Normalize vessel polls to one schema. Field names vary by provider; 0 or '' means unknown."""

    def get_number(field: str, fallback_field: str) -> Column:
        primary = null_if_zero(variants.number("ship", f"$.{field}"))
        return F.coalesce(
            primary, variants.number("ship", f"$.{fallback_field}")
        ).alias(field)

    def get_text(field: str, fallback_field: str) -> Column:
        is_zero = variants.number("ship", f"$.{field}").eqNullSafe(0)
        primary = F.when(~is_zero, null_if_empty(variants.text("ship", f"$.{field}")))
        return empty_if_null(
            F.coalesce(primary, variants.text("ship", f"$.{fallback_field}"))
        ).alias(field)

    vessel_records = F.coalesce(
        variants.records("body"), variants.records("body", "vessels")
    )
    mmsi_digits = variants.number("ship", "$.mmsi", "bigint").cast("string")
    return (
        explode_json_records(payloads, "vessels", vessel_records, "ship")
        .select(
            *_OBSERVATION_COLUMNS,
            empty_if_null(
                F.coalesce(mmsi_digits, variants.text("ship", "$.mmsi"))
            ).alias("mmsi"),
            get_text("name", "shipname"),
            get_number("lat", "latitude"),
            get_number("lon", "longitude"),
            get_text("type", "ship_type"),
            get_number("speed", "sog"),
            get_number("heading", "cog"),
        )
        .filter((F.col("lat") != 0) & (F.col("lon") != 0))
    )


def derive_flight_statuses(positions: DataFrame, lookups: DataFrame) -> DataFrame:
    """Derive the airline, emergency flag, vertical trend and freshness of each position."""
    callsign = F.upper(F.regexp_replace("callsign", WHITESPACE, ""))
    for length in (3, 2):
        prefix_column = f"prefix_{length}"
        airlines = labels(lookups, "airline", prefix_column, f"airline_{length}")
        positions = positions.withColumn(
            prefix_column, F.substring(callsign, 1, length)
        )
        positions = positions.join(airlines, prefix_column, "left")
    trend = (
        F.when(F.col("vert_rate") > LEVEL_FLIGHT_THRESHOLD_FPM, "climbing")
        .when(F.col("vert_rate") < -LEVEL_FLIGHT_THRESHOLD_FPM, "descending")
        .otherwise("level")
    )
    return positions.select(
        "payload_id",
        "position",
        "icao",
        "callsign",
        F.coalesce("airline_3", "airline_2").alias("airline"),
        F.col("squawk").isin(*EMERGENCY_SQUAWKS).alias("is_emergency"),
        trend.alias("trend"),
        (F.col("seen_pos") < LIVE_THRESHOLD_SECONDS).alias("is_live"),
        bucketize(F.col("seen_pos"), FRESHNESS_BUCKETS, "stale").alias("freshness"),
        F.col("callsign").startswith(LISTED_CARRIER_PREFIX).alias("is_listed_carrier"),
    ).fillna(False)


def build_flight_feature_collections(payloads: DataFrame) -> DataFrame:
    """Build one row per aircraft poll that serializes to a GeoJSON FeatureCollection."""
    positions = parse_flights(payloads)
    point = F.struct(
        F.lit("Point").alias("type"), F.array("lon", "lat").alias("coordinates")
    )
    feature = F.struct(
        F.lit("Feature").alias("type"),
        point.alias("geometry"),
        F.struct(*positions.drop(*_OBSERVATION_COLUMNS).columns).alias("properties"),
    )
    features_per_poll = positions.groupBy("payload_id").agg(
        collect_in_order(feature, "position").alias("features")
    )
    return (
        filter_by_kind(payloads, "aircraft")
        .join(features_per_poll, "payload_id", "left")
        .select(
            F.lit("FeatureCollection").alias("type"),
            "payload_id",
            "fetched_at",
            F.coalesce("features", F.array()).alias("features"),
        )
    )


def get_latest_positions(positions: DataFrame) -> DataFrame:
    """Return the latest position and observation count per ICAO address. Supports streaming."""
    last_seen = F.col("fetched_at").alias("last_seen")
    position_fix = F.struct(last_seen, "callsign", "lat", "lon", "alt", "seen_pos")
    return (
        positions.filter(F.col("icao") != "")
        .groupBy("icao")
        .agg(
            F.max_by(
                position_fix, F.struct("fetched_at", "payload_id", "position")
            ).alias("fix"),
            F.count("*").alias("sightings"),
        )
        .select("icao", "fix.*", "sightings")
    )


def with_staleness(latest_positions: DataFrame) -> DataFrame:
    """Add each position's age and status, relative to the latest observation of any aircraft."""
    as_of_time = latest_positions.agg(F.max("last_seen")).scalar()
    age = (F.unix_micros(as_of_time) - F.unix_micros("last_seen")) / 1e6 + F.zeroifnull(
        "seen_pos"
    )
    return (
        latest_positions.withColumn("age_seconds", age)
        .withColumn(
            "status", bucketize(F.col("age_seconds"), TRACK_STATUS_BUCKETS, "stale")
        )
        .drop("seen_pos")
    )


def _title_case(name: Column) -> Column:
    """Capitalize each ASCII word, including after hyphens and apostrophes (unlike `initcap`)."""
    words = F.split(F.lower(name), r"(?<![a-z0-9_])(?=[a-z])")

    def capitalize(word: Column) -> Column:
        capitalized = F.overlay(word, F.upper(F.substring(word, 1, 1)), 1)
        return F.when(word.rlike(r"\A[a-z]"), capitalized).otherwise(word)

    return F.array_join(F.transform(words, capitalize), "")
