"""Reference implementations of the flight, vessel and map asset queries."""

import math
import re
from collections import defaultdict

from tapehouse.queries.plain_sql import load_sql
from tests.brute_force.common import (
    get_path,
    labels,
    as_list,
    number,
    parse_json,
    payloads,
    select_fields,
)
from tests.support import run_sql


def flights_conform(folder):
    for metadata, aircraft in _iter_observations(
        folder, "aircraft", lambda body: get_path(body, "ac")
    ):
        lat, lon, alt_feet = (
            number(get_path(aircraft, name)) for name in ("lat", "lon", "alt_baro")
        )
        if None in (lat, lon, alt_feet) or not (40 <= lat <= 56 and 48 <= lon <= 88):
            continue
        model = (aircraft.get("desc") or "").lower()
        yield {
            **metadata,
            "icao": aircraft.get("hex") or "",
            "callsign": (aircraft.get("flight") or "").strip(),
            "lat": lat,
            "lon": lon,
            "alt": math.floor(alt_feet * 0.3048 + 0.5),
            "speed": number(aircraft.get("gs")),
            "heading": number(aircraft.get("track")),
            "reg": aircraft.get("r"),
            "aircraft": re.sub(r"(?a)\b[a-z]", lambda match: match[0].upper(), model)
            or None,
            "type_code": aircraft.get("t"),
            "vert_rate": number(aircraft.get("baro_rate")),
            "seen_pos": number(aircraft.get("seen_pos")),
            "squawk": aircraft.get("squawk"),
        }


def flight_state_vectors(folder):
    for metadata, state in _iter_observations(
        folder, "state_vectors", lambda body: get_path(body, "states")
    ):
        lon, lat, alt, speed, heading = (
            number(get_path(state, index)) for index in (5, 6, 7, 9, 10)
        )
        if None not in (lat, lon):
            fields = {
                "lat": lat,
                "lon": lon,
                "alt": alt,
                "speed": speed,
                "heading": heading,
            }
            yield {
                **metadata,
                "icao": state[0],
                "callsign": (state[1] or "").strip(),
                **fields,
            }


def vessels_conform(folder):
    field_aliases = {
        "name": "shipname",
        "lat": "latitude",
        "lon": "longitude",
        "type": "ship_type",
        "speed": "sog",
        "heading": "cog",
    }
    for metadata, vessel in _iter_observations(
        folder, "vessels", lambda body: get_path(body, "vessels") or body
    ):
        row = {
            **metadata,
            "mmsi": "" if get_path(vessel, "mmsi") is None else str(vessel["mmsi"]),
        }
        for name, alias in field_aliases.items():
            value = get_path(vessel, name) or get_path(vessel, alias)
            if name in ("name", "type"):
                row[name] = "" if value is None else str(value)
            else:
                row[name] = number(value)
        if row["lat"] and row["lon"]:
            yield row


def flight_status(folder):
    airline_labels = labels(folder, "airline")
    airlines = {
        prefix: name for prefix, name in airline_labels.items() if name is not None
    }
    for flight in flights_conform(folder):
        callsign = "".join(flight["callsign"].split()).upper()
        vert_rate = flight["vert_rate"] or 0
        age_seconds = flight["seen_pos"]
        freshness_buckets = {
            15: "just_now",
            90: "seconds",
            3600: "minutes",
            math.inf: "stale",
        }
        yield {
            **select_fields(flight, "payload_id", "position", "icao", "callsign"),
            "airline": airlines.get(callsign[:3], airlines.get(callsign[:2])),
            "is_emergency": flight["squawk"] in ("7500", "7600", "7700"),
            "trend": (
                "climbing"
                if vert_rate > 200
                else "descending" if vert_rate < -200 else "level"
            ),
            "is_live": age_seconds is not None and age_seconds < 60,
            "freshness": (
                None
                if age_seconds is None
                else _bucket_label(age_seconds, freshness_buckets)
            ),
            "is_listed_carrier": flight["callsign"].startswith("KC"),
        }


def stream_aircraft_positions(folder):
    tracks = defaultdict(list)
    for flight in flights_conform(folder):
        if flight["icao"]:
            tracks[flight["icao"]].append(flight)
    max_fetched_at = max(
        (track[-1]["fetched_at"] for track in tracks.values()), default=None
    )
    for icao, track in tracks.items():
        latest = track[-1]
        age_seconds = (max_fetched_at - latest["fetched_at"]).total_seconds() + (
            latest["seen_pos"] or 0
        )
        yield {
            "icao": icao,
            "last_seen": latest["fetched_at"],
            **select_fields(latest, "callsign", "lat", "lon", "alt"),
            "sightings": len(track),
            "age_seconds": age_seconds,
            "status": _bucket_label(
                age_seconds, {60: "live", 3600: "recent", math.inf: "stale"}
            ),
        }


def map_assets(folder):
    size_rules = {
        "mines": ("production_tpa", 1000, [4000, 15000, 1000000]),
        "oil_fields": ("capacity_bpd", 80000, [150000, 450000]),
        "rail": ("annual_tonnage_mt", 10, [11, 21]),
        "ports": ("capacity_tpa", 5000000, [8000000, 18000000]),
    }
    category_rules = {
        "mines": ("mineral", ["gold", "copper", "coal"], "uranium"),
        "ports": ("type", ["border_crossing", "dry_port"], "seaport"),
    }
    for payload in payloads(folder, "geo_layer"):
        layer = payload["subject"]
        for position, feature in enumerate(
            as_list(get_path(parse_json(payload["body"]), "features"))
        ):
            properties = get_path(feature, "properties") or {}
            geometry_type = get_path(feature, "geometry", "type")
            points = get_path(feature, "geometry", "coordinates")
            points = [points] if geometry_type == "Point" else points
            size_class = category = None
            if layer in size_rules and geometry_type != "LineString":
                size_key, default, thresholds = size_rules[layer]
                size = (
                    default
                    if properties.get(size_key) is None
                    else properties[size_key]
                )
                size_class = 1 + sum(size >= threshold for threshold in thresholds)
            if layer in category_rules:
                category_key, allowed_values, default = category_rules[layer]
                category = (
                    properties[category_key]
                    if properties.get(category_key) in allowed_values
                    else default
                )
            yield {
                "payload_id": payload["payload_id"],
                "position": position,
                "layer": layer,
                "asset_id": properties.get("id"),
                "name": properties.get("name"),
                "ticker": properties.get("ticker"),
                "geometry_type": geometry_type,
                "vertices": None if points is None else len(points),
                "lon": number(get_path(points, 0, 0)),
                "lat": number(get_path(points, 0, 1)),
                "size_class": size_class,
                "category": category,
            }


def rail_lines(folder):
    layers = {
        row["payload_id"]: parse_json(row["body"])
        for row in payloads(folder, "geo_layer")
    }
    for asset in map_assets(folder):
        if (asset["layer"], asset["geometry_type"]) == ("rail", "LineString"):
            feature = layers[asset["payload_id"]]["features"][asset["position"]]
            points = [
                list(map(number, point)) for point in feature["geometry"]["coordinates"]
            ]
            yield {
                **select_fields(asset, "payload_id", "position", "asset_id", "name"),
                "coordinates": points,
            }


def rail_hubs(folder):
    layers = {
        row["payload_id"]: parse_json(row["body"])
        for row in payloads(folder, "geo_layer")
    }
    for asset in map_assets(folder):
        if (asset["layer"], asset["geometry_type"]) == ("rail", "Point"):
            properties = get_path(
                layers[asset["payload_id"]], "features", asset["position"], "properties"
            )
            yield {
                **select_fields(
                    asset, "payload_id", "position", "asset_id", "name", "ticker"
                ),
                "hub_type": get_path(properties, "type"),
                "status": get_path(properties, "status"),
                **select_fields(asset, "lon", "lat"),
                "annual_tonnage_mt": number(get_path(properties, "annual_tonnage_mt")),
                "size_class": asset["size_class"],
            }


def asset_news(folder):
    mentions_sql = (
        f"FROM ({load_sql('company_mentions')}) ORDER BY pub_date DESC, article_id"
    )
    mentions_by_ticker = defaultdict(list)
    for mention in run_sql(folder, mentions_sql).to_pylist():
        mentions_by_ticker[mention["ticker"]].append(mention)
    for asset in map_assets(folder):
        for rank, article in enumerate(
            mentions_by_ticker[(asset["ticker"] or "").upper()][:5], start=1
        ):
            yield {
                **select_fields(asset, "payload_id", "position"),
                "news_position": rank,
                "ticker": asset["ticker"],
                **select_fields(
                    article, "article_id", "title", "source", "url", "pub_date"
                ),
            }


def _iter_observations(folder, kind, get_records):
    for payload in payloads(folder, kind):
        for position, record in enumerate(
            as_list(get_records(parse_json(payload["body"])))
        ):
            record_key = {"payload_id": payload["payload_id"], "position": position}
            yield {**record_key, "fetched_at": payload["fetched_at"]}, record


def _bucket_label(value, labels_by_upper_bound):
    return next(
        label
        for upper_bound, label in labels_by_upper_bound.items()
        if value < upper_bound
    )
