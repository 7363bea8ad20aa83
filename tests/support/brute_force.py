"""Row-by-row reference implementations for jobs that SQL cannot express, each named after its job."""

import heapq
import json
import math
from collections import defaultdict
from collections.abc import Iterator
from datetime import UTC
from decimal import ROUND_HALF_UP, Decimal
from itertools import groupby, pairwise
from operator import itemgetter

from haulwatch.plans.roads_sql import WITH_ROADS
from haulwatch.relations_sql import WITH_RELATIONS
from haulwatch.schemas import ATTRIBUTES
from tests.support.avro import decode_message
from tests.support.tables import Rows, Tables, epoch_ms_to_datetime


def haversine(a: dict, b: dict) -> float:
    """Return the great-circle distance in km between two rows with ``lat`` and ``lon``."""
    sin_half_dlat, sin_half_dlon = (
        math.sin(math.radians(b[name] - a[name]) / 2) for name in ("lat", "lon")
    )
    cos_lat_product = math.cos(math.radians(a["lat"])) * math.cos(
        math.radians(b["lat"])
    )
    return (
        2
        * 6371
        * math.asin(
            min(1, math.sqrt(sin_half_dlat**2 + cos_lat_product * sin_half_dlon**2))
        )
    )


def select_fields(row: dict, *names: str) -> dict:
    """Select the named fields from a row, using None for missing fields."""
    return {name: row.get(name) for name in names}


def iter_vehicle_tracks(tables: Tables) -> Iterator[Rows]:
    """Yield each vehicle's valid GPS fixes in timestamp order."""
    fixes = tables.sql(f"{WITH_RELATIONS} FROM fixes ORDER BY vehicle_id, ts, log_seq")
    return (list(track) for _, track in groupby(fixes, key=itemgetter("vehicle_id")))


def decode_unique_messages(tables: Tables) -> Rows:
    """Deduplicate the wire messages and decode them where possible."""
    registry = tables.sql("FROM wire_schemas")
    messages = tables.sql("SELECT DISTINCT * FROM wire_messages")
    return [decode_message(message, registry) for message in messages]


def get_decoded_messages(tables: Tables, topic: str) -> Rows:
    """Return a topic's successfully decoded messages with their record fields flattened."""
    return [
        {**message, **message["record"], **(message["record"].get("location") or {})}
        for message in decode_unique_messages(tables)
        if message["topic"] == topic and message["reason"] is None
    ]


def is_valid_timestamp(ts: int | None) -> bool:
    """Return whether a device timestamp is within the valid epoch millisecond range."""
    return ts is not None and 0 <= ts < 4e12


def wire_dead_letters(tables: Tables) -> Rows:
    return [
        select_fields(message, "log_seq", "topic", "reason", "schema_id")
        | {
            "payload_bytes": (
                None if message["payload"] is None else len(message["payload"])
            )
        }
        for message in decode_unique_messages(tables)
        if message["reason"]
    ]


def location_feed_ingest(tables: Tables) -> Rows:
    return [
        select_fields(row, "log_seq", "schema_id", "vehicle_id", "lat", "lon", "ts")
        | {
            "event_time": (
                epoch_ms_to_datetime(row["ts"])
                if is_valid_timestamp(row.get("ts"))
                else None
            ),
            "epoch_second": None if row.get("ts") is None else row["ts"] // 1000,
        }
        for row in get_decoded_messages(tables, "vehicle-location")
    ]


def sensor_feed_ingest(tables: Tables) -> Rows:
    def key_matches(row: dict) -> bool:
        return row["vehicle_id"] is not None and row["msg_key"] == str(
            row["vehicle_id"]
        )

    return [
        select_fields(
            row,
            "log_seq",
            "schema_version",
            "vehicle_id",
            "engine_temperature",
            "average_rpm",
        )
        | select_fields(row, "ts")
        | {"key_matches": key_matches(row)}
        for row in get_decoded_messages(tables, "vehicle-info")
    ]


def schema_version_usage(tables: Tables) -> Rows:
    keys_by_group = defaultdict(list)
    for message in decode_unique_messages(tables):
        if message["reason"] is None:
            day = message["arrived_at"].astimezone(UTC).date()
            keys_by_group[message["topic"], message["schema_version"], day].append(
                message["msg_key"]
            )
    return [
        {"topic": topic, "schema_version": version, "arrival_date": day}
        | {"messages": len(message_keys), "senders": len(set(message_keys) - {None})}
        for (topic, version, day), message_keys in keys_by_group.items()
    ]


def wire_alerting_job(tables: Tables) -> Rows:
    def get_valid_messages(topic: str) -> Rows:
        rows = get_decoded_messages(tables, topic)
        return [
            row
            for row in rows
            if row["vehicle_id"] is not None and is_valid_timestamp(row.get("ts"))
        ]

    alerts = defaultdict(list)
    rules = (
        ("ENGINE_OVERHEAT", "engine_temperature", 210),
        ("EXCESSIVE_RPM", "average_rpm", 7500),
    )
    for row in get_valid_messages("vehicle-info"):
        for alert_type, metric, threshold in rules:
            if (row.get(metric) or 0) > threshold:
                alerts[row["vehicle_id"]].append((row["ts"], alert_type, row[metric]))
    positions = (row for row in get_valid_messages("vehicle-location") if "lat" in row)
    fixes = [
        fix for fix in positions if abs(fix["lat"]) <= 90 and abs(fix["lon"]) <= 180
    ]
    for a, b in pairwise(sorted(fixes, key=itemgetter("vehicle_id", "ts", "log_seq"))):
        seconds = b["ts"] // 1000 - a["ts"] // 1000
        if a["vehicle_id"] == b["vehicle_id"] and seconds:
            if (speed := haversine(a, b) / seconds * 3600) > 120:
                alerts[b["vehicle_id"]].append((b["ts"], "EXCESSIVE_SPEED", int(speed)))
    latest_alerts = {
        vehicle_id: max(vehicle_alerts) for vehicle_id, vehicle_alerts in alerts.items()
    }
    return [
        {
            "vehicle_id": vehicle_id,
            "alert_type": alert_type,
            "alert_value": value,
            "ts": ts,
        }
        for vehicle_id, (ts, alert_type, value) in latest_alerts.items()
    ]


def wire_search_job(tables: Tables) -> Rows:
    def is_valid(row: dict) -> bool:
        return row["vehicle_id"] is not None and is_valid_timestamp(row.get("ts"))

    positions = [
        row
        for row in sorted(
            get_decoded_messages(tables, "vehicle-location"), key=itemgetter("log_seq")
        )
        if (row.get("ts") is None or is_valid_timestamp(row["ts"]))
        and ("lat" not in row or (abs(row["lat"]) <= 90 and abs(row["lon"]) <= 180))
    ]
    fixes, max_ts = [], 0
    for fix in (row for row in positions if is_valid(row) and "lat" in row):
        max_ts = max(max_ts, fix["ts"])
        if fix["ts"] >= max_ts - 1000:
            fixes.append(fix)
    rules = (
        ("ENGINE_OVERHEAT", "engine_temperature", 210),
        ("EXCESSIVE_RPM", "average_rpm", 7500),
    )
    alerts = [
        (row, alert_type, row[metric])
        for row in filter(is_valid, get_decoded_messages(tables, "vehicle-info"))
        for alert_type, metric, threshold in rules
        if (row.get(metric) or 0) > threshold
    ]
    for a, b in pairwise(sorted(fixes, key=itemgetter("vehicle_id", "ts", "log_seq"))):
        seconds = b["ts"] // 1000 - a["ts"] // 1000
        if a["vehicle_id"] == b["vehicle_id"] and seconds:
            if (speed := haversine(a, b) / seconds * 3600) > 120:
                alerts.append((b, "EXCESSIVE_SPEED", int(speed)))

    def build_document(index_name: str, row: dict, fields: dict) -> dict:
        vehicle_id, ts = row["vehicle_id"], row.get("ts")
        return {
            "index_name": index_name,
            "log_seq": row["log_seq"],
            "vehicle_id": None if vehicle_id is None else str(vehicle_id),
            "event_time": None if ts is None else epoch_ms_to_datetime(ts),
        } | select_fields(
            fields, "lat", "lon", "alert_type", "alert_value", *ATTRIBUTES
        )

    vehicle_dim = {
        row["vehicle_id"]: row for row in tables.sql("FROM vehicle_description")
    }
    docs = [
        build_document("vehicle-location", row, select_fields(row, "lat", "lon"))
        for row in positions
    ]
    for row, alert_type, value in alerts:
        fields = vehicle_dim.get(row["vehicle_id"], {}) | {
            "alert_type": alert_type,
            "alert_value": value,
        }
        docs.append(build_document("vehicle-alerts-enriched", row, fields))
    return docs


def parse_road_file(body: str | None) -> dict[str, Rows]:
    """Parse a road file into points per road, sorted by km. Return an empty dict if it is malformed."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    def is_point(value: object) -> bool:
        return isinstance(value, dict) and all(
            type(value.get(name)) in (int, float, type(None))
            for name in ("km", "lat", "lon")
        )

    def is_road(value: object) -> bool:
        return isinstance(value, list) and all(map(is_point, value))

    try:
        roads = json.loads(body or "", parse_constant=reject_constant)
    except ValueError:
        return {}
    if not (isinstance(roads, dict) and all(map(is_road, roads.values()))):
        return {}
    return {
        road: sorted(
            (
                {name: float(point.get(name) or 0) for name in ("km", "lat", "lon")}
                for point in points
                if point.get("lat") is not None and point.get("lon") is not None
            ),
            key=itemgetter("km"),
        )
        for road, points in roads.items()
    }


def road_network_load(tables: Tables) -> Rows:
    return [
        {"file_id": file["file_id"], "road": road, "point_no": point_no, **point}
        for file in tables.sql("FROM road_files")
        for road, points in parse_road_file(file["body"]).items()
        for point_no, point in enumerate(points, 1)
        if len(points) >= 2
    ]


def road_sources_merge(tables: Tables) -> Rows:
    latest = defaultdict(dict)
    for file in tables.sql("FROM road_files ORDER BY file_id"):
        for road, points in parse_road_file(file["body"]).items():
            if points:
                latest[road][file["survey"]] = [
                    p | select_fields(file, "survey", "file_id") for p in points
                ]
    rows = []
    for road, points_by_survey in latest.items():
        dense = [
            point for point in points_by_survey.get("dense", []) if point["km"] <= 200
        ]
        coarse = [
            p
            for p in points_by_survey.get("coarse", [])
            if not dense or p["km"] > dense[-1]["km"]
        ]
        rows += [
            {"road": road, "point_no": n, **p} for n, p in enumerate(dense + coarse, 1)
        ]
    return rows


def road_shortest_distances(tables: Tables) -> Rows:
    points = tables.sql(f"{WITH_ROADS} FROM road_points ORDER BY road, point_no")
    node_key = itemgetter("lat", "lon")
    adjacency = defaultdict(list)
    roads_by_node = defaultdict(set)
    for point in points:
        point["metre"] = int(
            Decimal(point["km"] * 1000).to_integral_value(ROUND_HALF_UP)
        )
        roads_by_node[node_key(point)].add(point["road"])
    for a, b in pairwise(points):
        if a["road"] == b["road"]:
            adjacency[node_key(a)].append((b["metre"] - a["metre"], node_key(b)))
            adjacency[node_key(b)].append((b["metre"] - a["metre"], node_key(a)))
    rows = []
    for start in (point for point in points if point["point_no"] == 1):
        queue = [(0, node_key(start))]
        visited = set()
        reached_roads = {start["road"]}
        while queue and queue[0][0] <= 110_000:
            distance_m, node = heapq.heappop(queue)
            if node not in visited:
                visited.add(node)
                for road in roads_by_node[node] - reached_roads:
                    rows.append(
                        {
                            "from_road": start["road"],
                            "to_road": road,
                            "distance_m": distance_m,
                        }
                    )
                reached_roads |= roads_by_node[node]
                for edge_length, neighbour in adjacency[node]:
                    heapq.heappush(queue, (distance_m + edge_length, neighbour))
    return rows


def vehicle_stops(tables: Tables) -> Rows:
    candidate_stops = []
    for first_fix, *remaining_fixes in iter_vehicle_tracks(tables):
        candidate_stops.append([first_fix])
        for fix in remaining_fixes:
            if (
                haversine(candidate_stops[-1][0], fix) <= 0.1
                and fix["ts"] - candidate_stops[-1][-1]["ts"] <= 600_000
            ):
                candidate_stops[-1].append(fix)
            else:
                candidate_stops.append([fix])
    return [
        {
            "vehicle_id": stop[0]["vehicle_id"],
            "start_ts": stop[0]["ts"],
            "end_ts": stop[-1]["ts"],
        }
        | select_fields(stop[0], "lat", "lon")
        | {"fixes": len(stop)}
        for stop in candidate_stops
        if stop[-1]["ts"] - stop[0]["ts"] >= 180_000
    ]


def alert_throttle_stream(tables: Tables) -> Rows:
    sent_alerts = []
    last_sent_at = {}
    suppressed_counts = defaultdict(int)
    query = "FROM logged WHERE alert_type IS NOT NULL ORDER BY arrived_at, log_seq"
    for alert in tables.sql(f"{WITH_RELATIONS} {query}"):
        key = alert["vehicle_id"], alert["alert_type"]
        if (
            key in last_sent_at
            and (alert["arrived_at"] - last_sent_at[key]).total_seconds() < 300
        ):
            suppressed_counts[key] += 1
        else:
            last_sent_at[key] = alert["arrived_at"]
            row = select_fields(
                alert, "log_seq", "vehicle_id", "alert_type", "alert_value", "ts"
            )
            sent_alerts.append(
                row | {"suppressed_before": suppressed_counts.pop(key, 0)}
            )
    return sent_alerts


def alert_enrichment_cached_stream(tables: Tables) -> Rows:
    vehicle_dim = {
        row["vehicle_id"]: row for row in tables.sql("FROM vehicle_description")
    }
    requests_query = "FROM requests ORDER BY requested_at DESC, request_id DESC"
    requests = tables.sql(f"{WITH_RELATIONS} {requests_query}")
    rows, cache = [], {}
    alerts_query = "FROM logged WHERE NOT deleted ORDER BY arrived_at, log_seq"
    for alert in tables.sql(f"{WITH_RELATIONS} {alerts_query}"):
        now = alert["arrived_at"]
        vehicle_id = alert["vehicle_id"]
        while requests and requests[-1]["requested_at"] <= now:
            request = requests.pop()
            vehicle_dim[request["vehicle_id"]] = request
        if (
            vehicle_id in cache
            and (now - cache[vehicle_id]["loaded_at"]).total_seconds() >= 600
        ):
            del cache[vehicle_id]
        lookup_result = select_fields(vehicle_dim.get(vehicle_id, {}), *ATTRIBUTES)
        lookup_result |= {"cache_hit": False, "loaded_at": now}
        row = select_fields(
            alert,
            "log_seq",
            "vehicle_id",
            "alert_type",
            "alert_value",
            "ts",
            "arrived_at",
        )
        rows.append(row | cache.get(vehicle_id, lookup_result))
        cache.setdefault(vehicle_id, lookup_result | {"cache_hit": True})
    return rows
