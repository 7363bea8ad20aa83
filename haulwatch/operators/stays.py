"""Stay point detection: find where vehicles were stationary.

Whether a fix starts a new stay depends on the previous stay's anchor, so a track must be scanned in
order. Long tracks are still processed as parallel slices. Each slice starts from an estimate of its
incoming open stay and reports the outcome for every candidate first anchor. Chaining these outcomes
gives the true initial state of each slice, which a second pass confirms. Only a slice that begins
with a long stop has too many candidates to report; it is rescanned if its estimate changes.
"""

from collections.abc import Callable, Mapping
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from haulwatch.functions.geo import EARTH_RADIUS_KM
from haulwatch.kernels.slices import MAX_ROWS_IN_MEMORY
from haulwatch.kernels.stays import (
    FIX_COLUMNS,
    SEGMENT_SCHEMA,
    Stay,
    StayRule,
    Track,
    stay_pieces,
)
from haulwatch.operators.series import Series
from haulwatch.operators.speed import TRIP_GAP_MS, by_vehicle_time

# Approximate cap on the number of candidate first anchors reported across all slices.
MAX_WAYS_IN = 200_000

OpenStaysBySlice = Mapping[int, Stay]


def detect_stays(fixes: DataFrame, radius_km: float, min_ms: int) -> DataFrame:
    """Find runs of fixes that stay within ``radius_km`` of their first fix for at least ``min_ms``."""
    rule = StayRule(radius_km / EARTH_RADIUS_KM, TRIP_GAP_MS, min_ms)

    def scan_slices(
        series: Series, open_stays: OpenStaysBySlice, max_candidates: int = 0
    ) -> DataFrame:
        kernel = partial(
            stay_pieces, rule=rule, incoming=open_stays, most_ways=max_candidates
        )
        return series.map_slices(
            kernel, FIX_COLUMNS, from_arrow_schema(SEGMENT_SCHEMA), MAX_ROWS_IN_MEMORY
        )

    tracks, open_stays = by_vehicle_time(fixes), {}
    if tracks.is_cut is not None:
        long_tracks = tracks.where(tracks.is_cut)
        max_slices = 2 * tracks.cuts + long_tracks.rows.count() // MAX_ROWS_IN_MEMORY
        open_stays = _resolve_open_stays(
            partial(scan_slices, long_tracks, max_candidates=MAX_WAYS_IN // max_slices),
            rule,
        )
    return (
        scan_slices(tracks, open_stays)
        .groupBy("vehicle_id", "anchor_seq", "start_ts", "lat", "lon")
        .agg(F.max("end_ts").alias("end_ts"), F.sum("fixes").alias("fixes"))
        .where(F.col("end_ts") - F.col("start_ts") >= min_ms)
        .select("vehicle_id", "start_ts", "end_ts", "lat", "lon", "fixes")
    )


def _resolve_open_stays(
    scan_slices: Callable[[OpenStaysBySlice], DataFrame], rule: StayRule
) -> OpenStaysBySlice:
    """Iterate until each slice's incoming open stay converges. Collects only one row per slice."""
    open_stays: OpenStaysBySlice = {}
    while True:
        slice_ends = sorted(scan_slices(open_stays).where("closes_slice").collect())
        estimates = _next_guesses(slice_ends, open_stays, rule)
        if estimates == open_stays:
            return open_stays
        open_stays = estimates


def _next_guesses(
    ends: list[Row], used: OpenStaysBySlice, rule: StayRule
) -> OpenStaysBySlice:
    estimates = {}
    for _, slice_ends in groupby(ends, key=lambda row: row.vehicle_id):
        open_stay = None
        for row in slice_ends:
            stay = Stay(*(row[name] for name in Stay._fields))
            if open_stay is not None:
                estimates[row.slice_seq] = open_stay
                is_stationary = (stay.start_ts, stay.anchor_seq) <= (
                    row.slice_ts,
                    row.slice_seq,
                )
                if row.ways_in:
                    *fixes, final_stays = zip(*row.ways_in)
                    stay = Stay(
                        *final_stays[Track(*fixes, rule).first_anchor(open_stay)]
                    )
                elif is_stationary and open_stay != used.get(row.slice_seq):
                    # A parked vehicle will most likely keep the corrected anchor as well.
                    stay = open_stay._replace(end_ts=stay.end_ts)
            open_stay = stay
    return estimates
