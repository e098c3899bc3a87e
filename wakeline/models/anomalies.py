"""Fit a baseline of normal vessel movement in each sea area, and compute anomaly scores for track segments.

A motion state is a (speed band, course sector) pair. Each vessel is counted once (one "vote") per state and area, so
neither a high-frequency transponder nor a placeholder MMSI can skew the baseline. The probability of a state is
estimated from the counts for the vessel's group in that area. Sparse counts are smoothed towards all groups in the
area, and those towards the group's global speed distribution. A fix's surprisal is ``-log2(probability)``, in bits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wakeline.analytics.fixes import FIX_KEY, MOVING_KNOTS
from wakeline.analytics.tracks import with_segment_number
from wakeline.functions import geo, named, with_columns
from wakeline.operators.joins import LookupTable
from wakeline.schemas import MOTION_FIELDS
from wakeline.sources.scratch import materialize

AREAS_PER_DEGREE = 4
SECTORS = 8

# Lower bounds, in knots, of the non-stationary speed bands.
SPEED_BANDS = (MOVING_KNOTS, 5, 9, 13, 18, 25, 35)

# Pseudo-count given to the broader estimate when it is used as the prior for a narrower one.
PRIOR_VOTES = 8

# A fix is anomalous if its motion state is expected for fewer than about one in 2**8 vessels in the area.
ANOMALY_THRESHOLD_BITS = 8

_AREA = ["cell_x", "cell_y"]
_WAY = ["band", "sector"]
_STATIONARY = -1


def movements(fixes: DataFrame) -> DataFrame:
    """Count each segment's fixes by area, vessel group and motion state, which is null if speed or course is unknown.

    ``fixes`` must have a ``vessel_group`` column.
    """
    df = with_segment_number(fixes.select(*FIX_KEY, *MOTION_FIELDS, "vessel_group"))
    course_sector = f"int(cog * {SECTORS} / 360 + 0.5) % {SECTORS}"
    state_cols = named(
        band=" + ".join(f"int(sog >= {knots})" for knots in SPEED_BANDS),
        sector=f"CASE WHEN sog < {MOVING_KNOTS} THEN {_STATIONARY} WHEN sog IS NOT NULL THEN {course_sector} END",
    )
    grouped = df.groupBy(
        "mmsi",
        "segment_no",
        *named(**geo.grid_cell(AREAS_PER_DEGREE)),
        "vessel_group",
        *state_cols,
    )
    return grouped.agg(
        *named(
            fixes="count(*)",
            start_time="min(base_date_time)",
            end_time="max(base_date_time)",
        )
    )


def fit_baseline(movements_df: DataFrame, path: str) -> None:
    """Write each area's distinct vessel counts by group and motion state, and each group's global speed histogram."""
    grouped = movements_df.filter("sector IS NOT NULL").groupBy(
        *_AREA, "vessel_group", *_WAY
    )
    counts_df = materialize(grouped.agg(*named(votes="count(DISTINCT mmsi)")), "votes")
    area_aggs = named(ballots="collect_list(struct(vessel_group, band, sector, votes))")
    counts_df.groupBy(*_AREA).agg(*area_aggs).write.parquet(f"{path}/areas")
    band_sums = ", ".join(
        f"sum(IF(band = {band}, votes, 0))" for band in range(len(SPEED_BANDS) + 1)
    )
    fleet = counts_df.groupBy("vessel_group").agg(
        *named(band_votes=f"array({band_sums})", fleet_votes="sum(votes)")
    )
    fleet.write.parquet(f"{path}/fleet")


def _with_surprisal(states_df: DataFrame, path: str, voted: bool) -> DataFrame:
    """Add the surprisal column ``bits`` to distinct combinations of area, vessel group and motion state."""
    spark = states_df.sparkSession
    areas = LookupTable.measured(
        spark.read.parquet(f"{path}/areas"), _AREA, extra_bytes="64 * size(ballots)"
    )
    fleet = LookupTable.counted(spark.read.parquet(f"{path}/fleet"), ["vessel_group"])

    def exclude_self(count_expr: str) -> str:
        return f"greatest({count_expr} - {int(voted)}, 0)"

    def sum_counts(condition: str) -> str:
        return exclude_self(
            f"aggregate(ballots, 0L, (total, b) -> total + IF({condition}, b.votes, 0))"
        )

    def smooth(group_filter: str, prior: str) -> str:
        state_count = sum_counts(
            f"{group_filter} AND b.band = band AND b.sector = sector"
        )
        return f"(({state_count} + {PRIOR_VOTES} * {prior}) / ({sum_counts(group_filter)} + {PRIOR_VOTES}))"

    speed_prob = f"({exclude_self('band_votes[band]')} + 1) / ({exclude_self('fleet_votes')} + {len(SPEED_BANDS) + 1})"
    global_prior = f"({speed_prob} / IF(sector = {_STATIONARY}, 1, {SECTORS}))"
    state_prob = smooth("b.vessel_group = vessel_group", smooth("true", global_prior))
    return fleet.join(areas.join(states_df)).select(
        *states_df.columns, *named(bits=f"-log2({state_prob})")
    )


def score_segments(
    movements_df: DataFrame, path: str, voted: bool = False
) -> DataFrame:
    """Return each segment's mean surprisal (``score``), peak surprisal and fraction of anomalous fixes.

    Set ``voted`` if the baseline was fitted on these same movements, to apply a leave-one-out correction for the
    vessel's own contribution. A segment with no known speed and course has a null score.
    """
    states_df = (
        movements_df.filter("sector IS NOT NULL")
        .select(*_AREA, "vessel_group", *_WAY)
        .distinct()
    )
    surprisal_lookup = LookupTable.measured(
        _with_surprisal(states_df, path, voted), states_df.columns
    )
    scored_df = with_columns(
        surprisal_lookup.join(movements_df), judged="IF(bits IS NULL, 0, fixes)"
    )
    return scored_df.groupBy("mmsi", "segment_no").agg(
        *named(
            vessel_group="max(struct(fixes, vessel_group)).vessel_group",
            start_time="min(start_time)",
            end_time="max(end_time)",
            fixes="sum(fixes)",
            score="try_divide(sum(bits * judged), sum(judged))",
            peak_score="max(bits)",
            unusual_share=f"try_divide(sum(IF(bits > {ANOMALY_THRESHOLD_BITS}, judged, 0)), sum(judged))",
        )
    )


def anomaly_scores(fixes: DataFrame, path: str) -> DataFrame:
    """Fit the baseline on all tracks, write it to ``path``, and score each segment against the other vessels."""
    movements_df = materialize(movements(fixes), "movements")
    fit_baseline(movements_df, path)
    return score_segments(movements_df, path, voted=True)
