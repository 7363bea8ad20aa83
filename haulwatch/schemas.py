"""Schemas for the input tables and for record types shared across jobs.

``log_seq`` is a message's sequence number in its log, ``arrived_at`` is its ingestion time and
``ts`` is the device-reported event time in epoch milliseconds.
"""

LOCATION_TOPIC = "vehicle-location"
ENGINE_TOPIC = "vehicle-info"
ENRICHED_ALERT_TOPIC = "vehicle-alerts-enriched"

ATTRIBUTES = ("vehicle_brand", "driver_name", "license_plate")
ATTRIBUTE_FIELDS = ", ".join(f"{name} string" for name in ATTRIBUTES)
ALERT_FIELDS = "alert_type string, alert_value int, ts bigint"

FIX_SCHEMA = "log_seq bigint, vehicle_id bigint, ts bigint, lat double, lon double"
ALERT_SCHEMA = f"log_seq bigint, vehicle_id bigint, {ALERT_FIELDS}"
ENRICHED_ALERT_SCHEMA = f"{ALERT_SCHEMA}, {ATTRIBUTE_FIELDS}"

INPUT_SCHEMAS = {
    "vehicle_location": (
        "log_seq bigint, vehicle_id bigint, location struct<lat: double, lon: double>, "
        "ts bigint, arrived_at timestamp"
    ),
    "vehicle_info": (
        "log_seq bigint, vehicle_id bigint, engine_temperature int, average_rpm int, "
        "ts bigint, arrived_at timestamp"
    ),
    "vehicle_description": f"vehicle_id bigint, {ATTRIBUTE_FIELDS}",
    "vehicle_requests": (
        f"request_id bigint, vehicle_id bigint, {ATTRIBUTE_FIELDS}, requested_at timestamp"
    ),
    "alert_log": (
        f"log_seq bigint, vehicle_id bigint, alert struct<{ALERT_FIELDS}>, arrived_at timestamp"
    ),
    "wire_messages": (
        "log_seq bigint, topic string, msg_key string, payload binary, arrived_at timestamp"
    ),
    "wire_schemas": "schema_id bigint, topic string, schema_version int, definition string",
    "index_messages": "log_seq bigint, topic string, payload string, arrived_at timestamp",
    "road_routes": "road string, points array<struct<km: double, lat: double, lon: double>>",
    "road_files": "file_id bigint, survey string, body string",
}
