"""Tests that the models learn a synthetic pattern without leakage from held-out rows."""

import random

import pytest
from pyspark.ml import PipelineModel

from haulwatch import Settings
from haulwatch.models import overheating, speed_forecast
from haulwatch.models.driving_styles import assign_styles
from tests.support.awkward_fleet import DAY, MINUTE, START_MS
from tests.support.tables import (
    assert_same_rows,
    create_dataframe,
    epoch_ms_to_datetime,
    collect_dicts,
    collect_sorted_tuples,
    write_tables,
)
from tests.support.verdicts import assert_job_result


def make_mean_reverting_fleet(held_out_seed: int) -> dict[str, list[tuple]]:
    """Generate telemetry with mean-reverting speeds and temperatures on two well-separated days."""
    fixes, readings = [], []
    for day, rng in ((0, random.Random(0)), (5, random.Random(held_out_seed))):
        for vehicle_id in range(6):
            speed, temperature, lon = 110, 190, 0
            for ts in range(
                START_MS + day * DAY, START_MS + day * DAY + 250 * MINUTE, MINUTE
            ):
                speed += (110 - speed) / 2 + rng.gauss(0, 8)
                temperature += (190 - temperature) / 5 + (speed - 110) + rng.gauss(0, 3)
                lon += speed / 60 / 111.19493
                fixes.append(
                    (len(fixes), vehicle_id, (0.0, lon), ts, epoch_ms_to_datetime(ts))
                )
                sensor_values = round(temperature), round(speed * 55)
                readings.append(
                    (
                        len(readings),
                        vehicle_id,
                        *sensor_values,
                        ts,
                        epoch_ms_to_datetime(ts),
                    )
                )
    fixes.append((-1, 0, None, None, epoch_ms_to_datetime(START_MS)))
    readings.append((-1, 0, 999, None, START_MS, epoch_ms_to_datetime(START_MS)))
    return {"vehicle_location": fixes, "vehicle_info": readings}


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "job, features",
    [
        (overheating.overheat_risk_model, overheating.FEATURES),
        (speed_forecast.next_speed_forecast, speed_forecast.FEATURES),
    ],
)
def test_saved_model_beats_baselines_without_data_leakage(
    spark, tmp_path, job, features
):
    job_dir = tmp_path / job.__name__
    data_dir, alt_holdout_dir = (
        write_tables(job_dir / str(seed), **make_mean_reverting_fleet(seed))
        for seed in (1, 2)
    )
    result = job(spark, Settings(data_dir, output_dir=str(tmp_path)))
    assert_job_result(job, result, data_dir)

    alt_train_df = job(spark, alt_holdout_dir).where("NOT held_out")
    assert_same_rows(
        collect_dicts(alt_train_df), collect_dicts(result.where("NOT held_out"))
    )

    assembler, _ = PipelineModel.load(str(job_dir / "model" / "version=0")).stages
    assert assembler.getInputCols() == list(features)


@pytest.mark.parametrize(
    "speeds, styles",
    [
        pytest.param(
            [80, 81, 110, 111, 140, 141], [0, 0, 1, 1, 2, 2], id="three groups"
        ),
        pytest.param([90, 90, 130], [0, 0, 1], id="two distinct vehicles"),
        pytest.param([100, 100, 100], [0, 0, 0], id="all alike"),
    ],
)
def test_styles_are_numbered_by_ascending_speed(spark, speeds, styles):
    rows = [(float(speed), 0.0) for speed in speeds]
    clustered_df = assign_styles(
        create_dataframe(spark, "mean_kmh double, speeding_share double", rows)
    )
    assert collect_sorted_tuples(clustered_df, "mean_kmh", "style") == list(
        zip(speeds, styles)
    )
