"""A small fleet dataset covering edge cases. All names and corrupt messages are synthetic."""

import json
import math
import random

from tests.support import avro
from tests.support.guarantees import ALERT_RECORD
from tests.support.tables import epoch_ms_to_datetime

START_MS = 1_742_774_400_000
MINUTE, HOUR, DAY = 60_000, 3_600_000, 86_400_000
BUSY = 7
HUGE_ID = 2**63 - 1
NEGATIVE_ID = -(2**63)
VEHICLE_IDS = [0, 1, 2, 3, 4, 5, BUSY, 12_345_678_901, HUGE_ID, NEGATIVE_ID]
NAN, INF = math.nan, math.inf
EDGE_CASE_TIMESTAMPS = [
    None,
    -1,
    -1500,
    0,
    900,
    1100,
    START_MS // 1000,
    START_MS * 1000,
    4 * 10**12,
    -(2**63),
]
EDGE_CASE_LOCATIONS = [
    None,
    (None, 1.0),
    (NAN, 1.0),
    (1.0, INF),
    (90.5, 0.0),
    (0.0, 0.0),
    (-0.0, 180.0),
]
EDGE_CASE_ROAD_POINTS = [
    None,
    (NAN, 1.0, 1.0),
    (-INF, 1.0, 1.0),
    (2.0, None, 1.0),
    (2.0, 91.0, 1.0),
]

REGISTRY = {
    11: (
        "vehicle-location",
        avro.record(
            "a", vehicle_id="long", location=avro.POINT_SCHEMA, ts=avro.TIMESTAMP_MILLIS
        ),
    ),
    2**32
    - 1: (
        "vehicle-location",
        avro.record(
            "b",
            ts=["long", "null"],
            note=["null", "string"],
            location=["null", avro.POINT_SCHEMA],
            vehicle_id=["null", "long"],
        ),
    ),
    12: (
        "vehicle-info",
        avro.record(
            "c",
            vehicle_id="long",
            engine_temperature="int",
            average_rpm="int",
            ts="long",
        ),
    ),
    263: (
        "vehicle-info",
        avro.record(
            "d",
            note="string",
            average_rpm=["null", "int"],
            vehicle_id=["null", "long"],
            ts=["null", "long"],
        ),
    ),
    27: ("vehicle-alerts", ALERT_RECORD),
}


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for all input tables. Log tables are in log order."""
    rng = random.Random(seed)
    locations = _to_arrival_log(rng, _fixes(rng))
    readings = _to_arrival_log(rng, _generate_readings(rng))
    return {
        "vehicle_location": locations,
        "vehicle_info": readings,
        "vehicle_description": _generate_vehicle_descriptions(),
        "vehicle_requests": _generate_requests(rng),
        "alert_log": _generate_alert_log(rng),
        "wire_schemas": [
            (schema_id, topic, version, json.dumps(schema))
            for version, (schema_id, (topic, schema)) in enumerate(REGISTRY.items())
        ],
        "wire_messages": _generate_wire_messages(rng, locations[::3], readings[::3]),
        "index_messages": _generate_index_messages(rng),
        "road_routes": _generate_routes(rng),
        "road_files": _generate_road_files(rng),
    }


def _make_line_points(
    lat: float, lon: float, lat_step: float, lon_step: float, num_points: int
) -> list[tuple]:
    def wrap_longitude(degrees: float) -> float:
        return round((degrees + 180) % 360 - 180, 6)

    return [
        (round(lat + lat_step * n, 6), wrap_longitude(lon + lon_step * n))
        for n in range(num_points)
    ]


ROADS = {
    "east": _make_line_points(45.0, 0.0, 0, 0.01, 40),
    "north": _make_line_points(44.95, 0.1, 0.005, 0, 40),
    "Ñ bypass": _make_line_points(45.05, 0.1, 0, 0.01, 30),
    "east twin": _make_line_points(45.0, 0.2, 0, 0.01, 25),
    "date line": _make_line_points(-17.0, 179.92, 0, 0.008, 24),
    "polar": _make_line_points(89.995, -180.0, 0, 30, 12),
}


def _generate_routes(rng: random.Random) -> list[tuple]:
    routes = []
    for road, coordinates in ROADS.items():
        spacing = 5.0005 if road == "east twin" else 0.7865
        points = [
            (n * spacing or None, *location) for n, location in enumerate(coordinates)
        ]
        points += [points[3], *EDGE_CASE_ROAD_POINTS]
        rng.shuffle(points)
        routes.append((road, points))
    edge_case_routes = {
        "none": None,
        "empty": [],
        "lone": [(-3.0, 45.0, 0.05)],
        "": [(1.0, 0.0, -0.0)] * 2,
    }
    return [*routes, *edge_case_routes.items()]


def _simulate_drive(
    rng: random.Random, points: list[tuple], ts: int, step_ms: int
) -> list[tuple]:
    """Generate noisy (location, ts) fixes along a road, with random stops."""
    track, position, stop_remaining_ms = [], 0.0, 0
    while position < len(points) - 1:
        (lat, lon), (next_lat, next_lon) = points[int(position) : int(position) + 2]
        lon += ((next_lon - lon + 180) % 360 - 180) * (position % 1) + rng.gauss(
            0, 1e-4
        )
        lat += (next_lat - lat) * (position % 1) + rng.gauss(0, 1e-4)
        track.append(((lat, (lon + 180) % 360 - 180), ts))
        elapsed = rng.choice([step_ms, step_ms, step_ms + 333, step_ms // 20, 0])
        stop_remaining_ms = (
            200_000
            if stop_remaining_ms <= 0 and rng.random() < step_ms / 1e6
            else stop_remaining_ms - elapsed
        )
        position += (
            0 if stop_remaining_ms > 0 else elapsed / HOUR * rng.uniform(100, 180)
        )
        ts += elapsed
    return track


def _fixes(rng: random.Random) -> list[tuple]:
    route_with_turns = (
        ROADS["east"][:10] + ROADS["north"][10:20] + ROADS["Ñ bypass"][:8]
    )
    rows = []
    for day, points in zip(
        (0, 1, 3, 8),
        (route_with_turns, ROADS["date line"], ROADS["polar"], ROADS["east"]),
    ):
        start_ts = START_MS + day * DAY - 5 * MINUTE
        convoy_track = _simulate_drive(rng, points, start_ts, 30_000)
        for vehicle_id in rng.sample([v for v in VEHICLE_IDS if v != BUSY], 4):
            rows += [
                (vehicle_id, (lat - rng.random() / 2e3, lon), ts)
                for (lat, lon), ts in convoy_track
            ]
        rows += [
            (BUSY, location, ts)
            for location, ts in _simulate_drive(rng, points, start_ts, 10_000)
        ]
    parked_ts = START_MS + 5 * DAY
    rows += [
        (BUSY, (45.0 + rng.random() / 2e3, 0.3), parked_ts + n * 5_000)
        for n in range(80)
    ]
    rows += [(BUSY, (45.0, 0.3), parked_ts + 400_000)] * 60
    for vehicle_id in range(20, 26):
        rows += [(vehicle_id, (45.0, 0.3), parked_ts + n * MINUTE) for n in range(5)]
    rows += [(3, (45.0, 0.3), parked_ts + n * 10 * MINUTE + n // 3) for n in range(5)]
    rows += [
        (vehicle_id, (10.0, 10.0), ts + 1) for vehicle_id, _, ts in rng.sample(rows, 12)
    ]
    for n, location in enumerate(EDGE_CASE_LOCATIONS):
        rows.append((rng.choice([None, 1, BUSY]), location, START_MS + n * 1000))
    rows += [
        (2, (0.0, 180.0 * (n % 2)), ts) for n, ts in enumerate(EDGE_CASE_TIMESTAMPS)
    ]
    return rows + rng.sample(rows, 30)


def _generate_readings(rng: random.Random) -> list[tuple]:
    edge_case_temperatures = [None, -40, 79, 80, 210, 211, 249, 250, 2**31 - 1]
    edge_case_rpms = [None, 1499, 1500, 7500, 7501, 8999, 9000, 2**31 - 1]
    rows = []
    for _ in range(600):
        vehicle_id = rng.choice(
            [BUSY, BUSY, BUSY, 1, 20, None, rng.choice(VEHICLE_IDS)]
        )
        ts = (
            START_MS
            + rng.choice([0, 1, 3, 5, 8]) * DAY
            + rng.randrange(-10, 70) * 30_000
        )
        rpm = rng.randrange(5000, 8200)
        temperature = rpm // 40 + rng.randrange(10, 40)
        rows.append(
            (
                vehicle_id,
                (
                    rng.choice(edge_case_temperatures)
                    if rng.random() < 0.15
                    else temperature
                ),
                rng.choice(edge_case_rpms) if rng.random() < 0.15 else rpm,
                ts + rng.choice([0, 0, 1]),
            )
        )
    rows += [
        (30, 100 + n, 3000, START_MS + n * 10 * MINUTE + n // 8) for n in range(31)
    ]
    rows += [(BUSY, 150, 3000 + n, START_MS + 2 * DAY + n * 20_000) for n in range(60)]
    return (
        rows
        + [(2, 230, 8000, ts) for ts in EDGE_CASE_TIMESTAMPS]
        + rng.sample(rows, 30)
        + rows[:1] * 30
    )


def _to_arrival_log(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Add arrival times up to three days late and number rows by arrival. Rows must end with ts."""
    delays = [0] * 20 + [1000, 1001, 5000, HOUR, DAY, DAY, 3 * DAY]

    def get_send_ts(ts: int | None) -> int:
        return ts if START_MS - DAY < (ts or 0) < 2 * START_MS else START_MS

    arrivals = [(get_send_ts(row[-1]) + rng.choice(delays), row) for row in rows]
    arrivals.sort(key=lambda pair: pair[0])
    return [
        (n * 3 - 5, *row, epoch_ms_to_datetime(arrival_ts))
        for n, (arrival_ts, row) in enumerate(arrivals)
    ]


def _generate_vehicle_descriptions() -> list[tuple]:
    driver_names = [
        "Zoë",
        "Zoë",
        "",
        'say "hi"\r\nagain\\',
        "\U0001f69a",
        "Ａ",
        "Zoë",
        " x ",
    ]
    vehicle_ids = [0, 1, 2, BUSY, 99, 12_345_678_901, HUGE_ID, NEGATIVE_ID]
    brands = ["Alpha", "alpha", ""]
    rows = [
        (v, brands[v % 3], name, "AB123456C")
        for v, name in zip(vehicle_ids, driver_names)
    ]
    return [*rows, (30, "Steady", "Zoë", "no plate")]


def _generate_requests(rng: random.Random) -> list[tuple]:
    plates = ["AB123456C"] * 12 + [
        None,
        "",
        "ab123456c",
        "AB123456C\n",
        "AB１２３４５６C",
        "AB123456C ",
    ]
    rows = [
        (
            seq,
            rng.choice([BUSY, BUSY, BUSY, 0, 3, 4, HUGE_ID, None, 1000 + seq]),
            rng.choice(["Alpha"] * 6 + ["alpha", None]),
            rng.choice(["Zoë"] * 6 + ["", None]),
            rng.choice(plates),
            epoch_ms_to_datetime(
                START_MS + rng.randrange(-5, 60) * MINUTE + rng.choice([0, 0, 0.001])
            ),
        )
        for seq in range(150)
    ]
    return rows + rows[::9]


def _generate_alert_log(rng: random.Random) -> list[tuple]:
    alert_types = ["EXCESSIVE_SPEED"] * 6 + [
        "ENGINE_OVERHEAT",
        "engine_overhéat",
        "",
        None,
    ]
    rows, arrival_ts = [], START_MS - 10 * MINUTE
    for seq in range(500):
        arrival_ts += rng.choice([0, 0, 1_000, 1_000, 5_000, 9_000, 15_000, MINUTE])
        edge_case_times = [
            arrival_ts - 5_000,
            arrival_ts - 5_001,
            arrival_ts - 9 * DAY,
            rng.choice(EDGE_CASE_TIMESTAMPS),
        ]
        ts = rng.choice([arrival_ts] * 12 + edge_case_times)
        alert = (
            rng.choice(alert_types),
            rng.choice([None, 121, 121, 300, -(2**31)]),
            ts,
        )
        previous_alert = rows[-1][2] if rows else None
        alert = rng.choice(
            [alert] * 10 + [None, None, (None, None, None), previous_alert]
        )
        vehicle_id = rng.choice([BUSY, rng.choice(VEHICLE_IDS)])
        rows.append((seq * 2, vehicle_id, alert, epoch_ms_to_datetime(arrival_ts)))
    return [
        (-1, 1, ("EXCESSIVE_RPM", 8000, 0), epoch_ms_to_datetime(START_MS - DAY)),
        *rows,
    ]


def _generate_wire_messages(
    rng: random.Random, locations: list[tuple], readings: list[tuple]
) -> list[tuple]:
    def to_point_record(location: tuple | None) -> dict | None:
        return location and dict(zip(("lat", "lon"), location))

    def encode_message(
        strict_schema_id: int, nullable_schema_id: int, **fields: object
    ) -> tuple:
        schema_id = (
            nullable_schema_id
            if None in fields.values()
            else rng.choice([strict_schema_id, nullable_schema_id])
        )
        topic, schema = REGISTRY[schema_id]
        key = rng.choice([str(fields["vehicle_id"])] * 5 + [None, "07"])
        note = rng.choice(["", "é" * 100])
        return topic, key, avro.frame(schema_id, schema, {**fields, "note": note})

    messages = [
        encode_message(
            11,
            2**32 - 1,
            vehicle_id=vehicle_id,
            ts=ts,
            location=to_point_record(location),
        )
        for vehicle_id, location, ts in [row[1:4] for row in locations]
        + [
            (1, location, ts)
            for location in EDGE_CASE_LOCATIONS
            for ts in rng.sample(EDGE_CASE_TIMESTAMPS, 3)
        ]
        if None not in (location or ())
    ] + [
        encode_message(
            12,
            263,
            vehicle_id=vehicle_id,
            engine_temperature=temperature,
            average_rpm=rpm,
            ts=ts,
        )
        for _, vehicle_id, temperature, rpm, ts, _ in readings
    ]
    for topic, key, payload in rng.sample(messages, 12):
        header = payload[:5]
        offset = rng.randrange(len(payload))
        mutated_payload = (
            payload[:offset] + bytes([rng.randrange(256)]) + payload[offset + 1 :]
        )
        corrupt_payloads = [
            None,
            b"",
            payload[:offset],
            payload + b"\0",
            b"\1" + payload[1:],
            mutated_payload,
        ]
        corrupt_payloads += [
            header,
            header + b"\xff" * 30,
            b"\0\0\0\0\x63" + payload[5:],
            b"plain text",
        ]
        messages += [
            (topic, key, corrupt_payload) for corrupt_payload in corrupt_payloads
        ]
        messages += [
            (wrong_topic, key, payload)
            for wrong_topic in ("vehicle-alerts", topic.upper())
        ]
    rng.shuffle(messages)
    rows = [
        (n, *message, epoch_ms_to_datetime(START_MS + n))
        for n, message in enumerate(messages)
    ]
    return rows + rows[::11]


def _generate_index_messages(rng: random.Random) -> list[tuple]:
    def make_json_document(**choices: list) -> str:
        fields = {
            name: rng.choice(values[:1] * 12 + values)
            for name, values in choices.items()
        }
        sampled_fields = {
            name: value for name, value in fields.items() if rng.random() < 0.9
        }
        return json.dumps(
            sampled_fields,
            indent=rng.choice([None, 1]),
            ensure_ascii=rng.random() < 0.5,
        )

    vehicle_ids = [BUSY, "7", "é\n", HUGE_ID, -1, 7.0, True, None, [7], 2**64 - 1]
    locations = [
        {"lat": 45.5, "lon": 180},
        None,
        {"lat": "45", "lon": 1},
        {"lat": 91, "lon": 0},
    ]
    locations += [
        {"Lat": 1, "lon": 1},
        [1, 2],
        "none",
        {"lat": -9e1, "lon": 1e-7, "alt": []},
        {},
    ]
    payloads = [
        None,
        "",
        " ",
        "null",
        "42",
        "[{}]",
        " {}\r\n",
        "{} {}",
        "{}]",
        "{},1",
        "{'ts': 1}",
    ]
    payloads += ['{"ts": 1', '{"ts": 01}', '{"TS": "x"}', '{"ts": 1e3}', '{"ts": -0}']
    for _ in range(200):
        timestamps = [
            START_MS + rng.randrange(3 * HOUR),
            *EDGE_CASE_TIMESTAMPS,
            str(START_MS),
            5.0,
            True,
            2**70,
        ]
        payloads.append(
            make_json_document(
                vehicle_id=vehicle_ids,
                ts=timestamps,
                location=locations,
                alert_type=["EXCESSIVE_RPM", "ENGINE_OVERHEAT", 5, None],
                alert_value=[rng.randrange(9000), "high"],
                vehicle_brand=["Alpha", None],
                driver_name=[f"Ñame {rng.randrange(14)}", None],
            )
        )
    topics = ("vehicle-location", "vehicle-alerts-enriched", "vehicle-info")
    messages = [(topic, payload) for payload in payloads for topic in topics]
    rows = [
        (n, *message, epoch_ms_to_datetime(START_MS + n))
        for n, message in enumerate(messages)
    ]
    return rows + rows[::13]


def _generate_road_files(rng: random.Random) -> list[tuple]:
    def make_point() -> dict:
        km = rng.choice([None, -1, 0, 0.5, 150, 199.5, 200, 200.0, 200.5, 3e2])
        fields = {
            "km": km,
            "lat": rng.choice([None, 95, *(rng.random() for _ in range(6))]),
        }
        fields |= {"lon": rng.random() * 1e-7, "KM": "ignored"}
        return {name: value for name, value in fields.items() if rng.random() < 0.9}

    def make_json_body() -> str:
        edge_case_names = ["A-1", "a-1", "vía", 'q"uote', "", "$.x", "\U0001f69a"]
        names = rng.sample(edge_case_names, rng.randrange(4))
        roads = {
            name: [make_point() for _ in range(rng.randrange(6))] for name in names
        }
        return json.dumps(
            roads, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
        )

    duplicate_key_points = (
        '[{"km": 2, "km": 1, "lat": 1, "lon": 1}, {"lat": "x", "lat": 2, "lon": 2}]'
    )
    invalid_roads = ["null", "5", "{}", "[null]", "[[]]"]
    invalid_roads += ['[{"km": "1"}]', '[{"lat": true}]', '[{"km": NaN}]']
    bodies = [make_json_body() for _ in range(40)] + [
        None,
        "",
        "[]",
        f'{{"A": {duplicate_key_points}',
        f'{{"A": {duplicate_key_points}}} x',
    ]
    bodies += [
        f'{{"A": {duplicate_key_points}, "B": {invalid_road}}}'
        for invalid_road in invalid_roads
    ]
    bodies += [f'{{"R": 5, "R": {duplicate_key_points}}}']
    rng.shuffle(bodies)
    kinds = ["dense", "coarse"] * 4 + ["Dense"]
    return [(n, rng.choice(kinds), text) for n, text in enumerate(bodies)]
