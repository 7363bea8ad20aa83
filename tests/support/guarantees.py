"""Invariant checks for jobs with no single correct output, each named after its job."""

import math
from collections import Counter, defaultdict
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np

from haulwatch.plans.roads_sql import WITH_ROADS
from haulwatch.plans.search_sql import WITH_VALIDATED_MESSAGES
from haulwatch.plans.tracks_sql import GPS_SPIKES
from haulwatch.relations_sql import WITH_RELATIONS
from tests.support import avro
from tests.support.brute_force import haversine, select_fields, iter_vehicle_tracks
from tests.support.tables import Rows, Tables, assert_same_rows

ALERT_RECORD = avro.record(
    "alert",
    vehicle_id="long",
    alert_type=["null", "string"],
    alert_value=["null", "int"],
    ts=["null", "long"],
)


def assert_columns(rows: Rows, expected: Rows) -> None:
    """Assert that the rows match, comparing only the columns present in ``expected``."""
    assert_same_rows(
        [select_fields(row, *(expected[0] if expected else row)) for row in rows],
        expected,
    )


def alert_messages_encode(rows: Rows, tables: Tables) -> None:
    def encode_payload_hex(row: dict) -> str | None:
        return (
            None if row["deleted"] else avro.frame(27, ALERT_RECORD, row).hex().upper()
        )

    expected = [
        {
            "log_seq": row["log_seq"],
            "msg_key": f'{{"vehicle_id":{row["vehicle_id"]}}}',
            "payload_hex": encode_payload_hex(row),
        }
        for row in tables.sql(f"{WITH_RELATIONS} FROM logged")
    ]
    assert_columns(rows, expected)
    key_partitions = {(row["msg_key"], row["log_partition"]) for row in rows}
    assert len(key_partitions) == len(dict(key_partitions))
    keys_per_partition = Counter(partition for _, partition in key_partitions)
    assert set(keys_per_partition) <= {0, 1, 2}
    for partition in range(3):
        assert abs(
            keys_per_partition[partition] - len(key_partitions) / 3
        ) <= math.sqrt(len(key_partitions))


def speed_percentiles_approx(rows: Rows, tables: Tables) -> None:
    groups = tables.sql(f"""{WITH_RELATIONS}
        SELECT vehicle_brand, epoch_ms(ts)::DATE AS speed_date, list(speed_kmh) AS speeds
        FROM moves LEFT JOIN vehicle_description USING (vehicle_id)
        WHERE speed_kmh IS NOT NULL GROUP BY ALL""")
    key = itemgetter("vehicle_brand", "speed_date")
    speeds_by_group = {key(group): sorted(group["speeds"]) for group in groups}
    assert Counter(map(key, rows)) == Counter(speeds_by_group.keys())
    for row in rows:
        speeds = speeds_by_group[key(row)]
        n = row["speeds"]
        assert n == len(speeds)
        for percentile in (50, 85, 99):
            min_rank = max(math.floor((percentile / 100 - 0.005) * n), 1)
            max_rank = min(math.ceil((percentile / 100 + 0.005) * n), n)
            estimate = row[f"p{percentile}_kmh"]
            assert (
                speeds[min_rank - 1] * (1 - 1e-9)
                <= estimate
                <= speeds[max_rank - 1] * (1 + 1e-9)
            )


def active_vehicles_approx(rows: Rows, tables: Tables) -> None:
    exact_counts = tables.sql(f"""{WITH_RELATIONS},
        cells AS (
            SELECT floor(lat)::INT AS cell_lat, floor(lon)::INT AS cell_lon,
                epoch_ms(ts)::DATE AS activity_date, count(*) AS fixes,
                list(DISTINCT vehicle_id) AS ids
            FROM fixes GROUP BY ALL
        )
        SELECT *, len(ids) AS vehicles_day,
            list_unique(flatten(list(ids) OVER week)) AS vehicles_week
        FROM cells
        WINDOW week AS (
            PARTITION BY cell_lat, cell_lon
            ORDER BY activity_date RANGE INTERVAL 6 DAY PRECEDING)""")
    key = itemgetter("cell_lat", "cell_lon", "activity_date", "fixes")
    assert sorted(map(key, rows)) == sorted(map(key, exact_counts))
    for row, expected in zip(sorted(rows, key=key), sorted(exact_counts, key=key)):
        for column in ("vehicles_day", "vehicles_week"):
            assert abs(row[column] - expected[column]) <= max(
                2, 0.05 * expected[column]
            )


def find_max_interpolation_error(segment: Rows) -> tuple[float, int]:
    """Return the maximum error in km of interpolating between a segment's endpoints, and its index."""
    first, last = segment[0], segment[-1]

    def compute_error(fix: dict) -> float:
        fraction = (fix["ts"] - first["ts"]) / max(last["ts"] - first["ts"], 1)
        return haversine(
            fix, {x: first[x] + fraction * (last[x] - first[x]) for x in ("lat", "lon")}
        )

    return max(
        ((compute_error(fix), i) for i, fix in enumerate(segment[1:-1], 1)),
        default=(0, 0),
    )


def trips(track: Rows) -> list[Rows]:
    """Split a track into trips at gaps longer than 10 minutes."""
    split_indices = (
        i for i in range(1, len(track)) if track[i]["ts"] - track[i - 1]["ts"] > 600_000
    )
    return [
        track[start:end] for start, end in pairwise([0, *split_indices, len(track)])
    ]


def track_simplify(rows: Rows, tables: Tables) -> None:
    retained_seqs = {row["log_seq"] for row in rows}
    reference_count = 0
    expected = []
    columns = ("log_seq", "vehicle_id", "ts", "lat", "lon")
    for track in iter_vehicle_tracks(tables):
        for trip in trips(track):
            indices = [
                i for i, fix in enumerate(trip) if fix["log_seq"] in retained_seqs
            ]
            assert (indices[0], indices[-1]) == (0, len(trip) - 1)
            assert all(
                find_max_interpolation_error(trip[a : b + 1])[0] <= 0.1
                for a, b in pairwise(indices)
            )
            expected += [select_fields(trip[i], *columns) for i in indices]
            reference_count += min(len(trip), 2)
            segments = [trip]
            while segments:
                error, split_index = find_max_interpolation_error(
                    segment := segments.pop()
                )
                if error > 0.1:
                    reference_count += 1
                    segments += [segment[: split_index + 1], segment[split_index:]]
    assert_same_rows(rows, expected)
    assert len(rows) <= 1.5 * reference_count


def track_map_matching(rows: Rows, tables: Tables) -> None:
    spike_seqs = {spike["log_seq"] for spike in tables.sql(GPS_SPIKES)}
    expected_fix_counts = {}
    for track in iter_vehicle_tracks(tables):
        valid_fixes = [fix for fix in track if fix["log_seq"] not in spike_seqs]
        for trip_no, fixes in enumerate(trips(valid_fixes), 1):
            expected_fix_counts[fixes[0]["vehicle_id"], trip_no] = len(fixes)
    coords_by_road = {}
    for point in tables.sql(f"{WITH_ROADS} FROM road_points"):
        coords_by_road.setdefault(point["road"], set()).add(
            (point["lat"], point["lon"])
        )
    actual_fix_counts = {}
    sorted_rows = sorted(rows, key=itemgetter("vehicle_id", "step_no"))
    for trip_key, group in groupby(
        sorted_rows, key=itemgetter("vehicle_id", "trip_no")
    ):
        steps = list(group)
        actual_fix_counts[trip_key] = sum(step["fixes"] for step in steps)
        assert steps[0]["entered_by"] == "start"
        for prev_step, step in pairwise(steps):
            assert prev_step["end_ts"] <= step["start_ts"]
            assert step["entered_by"] != "start"
            assert (step["entered_by"] == "detour") == (step["road"] is None)
            if step["entered_by"] == "junction":
                assert coords_by_road[prev_step["road"]] & coords_by_road[step["road"]]
    assert actual_fix_counts == expected_fix_counts


def alert_dashboard(rows: Rows, tables: Tables) -> None:
    def build_json_field_sql(field: str, *json_types: str) -> str:
        path = f"'$.{field}'"
        return f"if(json_type(document, {path}) IN {list(json_types)}, document ->> {path}, NULL)"

    vehicle_sql = build_json_field_sql("vehicle_id", "VARCHAR", "BIGINT", "UBIGINT")
    type_sql = build_json_field_sql("alert_type", "VARCHAR")
    hour_sql = "epoch_ms(ts // 3600000 * 3600000)"
    panels = {
        "alert_total": ("NULL", "NULL", "NULL"),
        "alerts_by_type": ("NULL", type_sql, "NULL"),
        "alerts_by_hour": ("NULL", type_sql, hour_sql),
        "alerts_by_brand": (
            build_json_field_sql("vehicle_brand", "VARCHAR"),
            type_sql,
            "NULL",
        ),
        "top_drivers": (build_json_field_sql("driver_name", "VARCHAR"), "NULL", "NULL"),
        "top_vehicles": (vehicle_sql, "NULL", "NULL"),
        "position_total": ("NULL", "NULL", "NULL"),
        "positions_by_hour": ("NULL", "NULL", hour_sql),
    }
    rows_by_panel = defaultdict(list)
    for row in rows:
        rows_by_panel[row["panel"]].append(row)
    for panel, (label, alert_type, time_bucket) in panels.items():
        topic = (
            "vehicle-location"
            if panel.startswith("position")
            else "vehicle-alerts-enriched"
        )
        top_n_sql = "WHERE label IS NOT NULL ORDER BY documents DESC, label LIMIT 10"
        expected = tables.sql(f"""{WITH_VALIDATED_MESSAGES}
            FROM (
                SELECT {label} AS label, {alert_type} AS alert_type, {time_bucket} AS hour,
                    count(*) AS documents, count(DISTINCT {vehicle_sql}) AS vehicles,
                    epoch_ms(max(ts)) AS last_seen
                FROM vetted WHERE outcome = 'indexed' AND topic = '{topic}' GROUP BY 1, 2, 3
            ) {top_n_sql if panel.startswith("top") else ""}""")
        assert_columns(rows_by_panel[panel], expected)
    map_total = sum(row["documents"] for row in rows_by_panel["position_map"])
    assert map_total == sum(row["documents"] for row in rows_by_panel["position_total"])


def area_under_roc(scores: np.ndarray, labels: np.ndarray) -> float:
    """Compute ROC AUC: the probability that a positive scores above a negative, with ties counting half."""
    negatives = np.sort(scores[~labels])
    positives = scores[labels]
    doubled_ranks = negatives.searchsorted(positives, "left") + negatives.searchsorted(
        positives, "right"
    )
    return doubled_ranks.mean() / 2 / len(negatives)


def overheat_risk_model(rows: Rows, tables: Tables) -> None:
    expected = tables.sql(f"""{WITH_RELATIONS}
        SELECT log_seq, vehicle_id,
            arrived_at > (SELECT max(arrived_at) FROM vehicle_info) - INTERVAL 72 HOUR AS held_out,
            coalesce(max(engine_temperature) OVER soon > 210, false) AS overheats,
            engine_temperature
        FROM readings
        WHERE engine_temperature BETWEEN 80 AND 249 AND average_rpm BETWEEN 1500 AND 8999
        WINDOW soon AS (
            PARTITION BY vehicle_id ORDER BY ts RANGE BETWEEN 1 FOLLOWING AND 300000 FOLLOWING)
        QUALIFY engine_temperature <= 210""")
    temperatures = {row["log_seq"]: row.pop("engine_temperature") for row in expected}
    assert_columns(rows, expected)
    assert all(0 <= row["risk"] <= 1 for row in rows)
    holdout_rows = [row for row in rows if row["held_out"]]
    labels = np.array([row["overheats"] for row in holdout_rows], bool)
    if min(labels.sum(), (~labels).sum()) >= 100:
        risks = np.array([row["risk"] for row in holdout_rows])
        base_rate = np.mean([row["overheats"] for row in rows if not row["held_out"]])
        model_loss, baseline_loss = (
            -np.log(np.where(labels, p, 1 - p)).mean() for p in (risks, base_rate)
        )
        assert model_loss < baseline_loss
        holdout_temperatures = np.array(
            [temperatures[row["log_seq"]] for row in holdout_rows]
        )
        assert area_under_roc(risks, labels) >= area_under_roc(
            holdout_temperatures, labels
        )


def next_speed_forecast(rows: Rows, tables: Tables) -> None:
    expected = tables.sql(f"""{WITH_RELATIONS}
        SELECT log_seq, vehicle_id, speed_kmh, lag(speed_kmh) OVER track AS prev_speed_kmh,
            arrived_at > (SELECT max(arrived_at) FROM vehicle_location) - INTERVAL 72 HOUR
                AS held_out
        FROM moves
        WHERE speed_kmh BETWEEN 75 AND 145
        WINDOW track AS (PARTITION BY vehicle_id ORDER BY ts)
        QUALIFY ts - lag(ts) OVER track <= 600000""")
    assert_columns(rows, expected)
    assert all(75 <= row["predicted_kmh"] <= 145 for row in rows)
    training_speeds = [row["speed_kmh"] for row in rows if not row["held_out"]]
    get_speeds = itemgetter("speed_kmh", "predicted_kmh", "prev_speed_kmh")
    holdout_rows = [get_speeds(row) for row in rows if row["held_out"]]
    if min(len(training_speeds), len(holdout_rows)) >= 1000:
        actual_speeds, *forecasts = np.array(holdout_rows).T
        forecasts.append(np.mean(training_speeds))
        model_mse, *baseline_mses = (
            np.mean((forecast - actual_speeds) ** 2) for forecast in forecasts
        )
        assert model_mse < min(baseline_mses)


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    """Return the sum of squared distances from each point to its cluster centroid."""
    clusters = (points[labels == label] for label in np.unique(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def driving_style_clusters(rows: Rows, tables: Tables) -> None:
    expected = tables.sql(
        f"""{WITH_RELATIONS}
        SELECT vehicle_id, avg(speed_kmh) AS mean_kmh, avg((speed_kmh > 120)::INT) AS speeding_share
        FROM moves WHERE speed_kmh BETWEEN 75 AND 145 GROUP BY ALL HAVING count(*) >= 20"""
    )
    assert_columns(rows, expected)
    if not rows:
        return
    features = np.array([(row["mean_kmh"], row["speeding_share"]) for row in rows])
    points = features / np.where(features.std(axis=0) > 0, features.std(axis=0), 1)
    styles = np.array([row["style"] for row in rows])
    mean_speeds = [
        features[styles == style, 0].mean() for style in range(styles.max() + 1)
    ]
    assert len(mean_speeds) <= 3 and mean_speeds == sorted(mean_speeds)
    rng = np.random.default_rng(0)
    best_wcss = math.inf
    for _ in range(200):
        centroids = rng.choice(points, 3)
        for _ in range(20):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        best_wcss = min(best_wcss, within_cluster_sum_of_squares(points, labels))
    assert within_cluster_sum_of_squares(points, styles) <= 1.02 * best_wcss + 1e-12
