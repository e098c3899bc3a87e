"""Models outperform their baselines on held-out vessels, avoid data leakage, and handle minimal input."""

import math
import random
import statistics
from collections import Counter
from itertools import takewhile

import numpy as np
import pytest

from tests.brute_force import distance_nm, group_by
from tests.odd_data import numbered, report, simulate_track, table
from tests.support import assert_matches_sql, assert_rows, collect_records, sql_records
from wakeline.analytics.fixes import FIX_KEY, extract_detailed_fixes, extract_fixes
from wakeline.analytics.traffic import with_vessel_group
from wakeline.functions import with_columns
from wakeline.models import (
    anomalies,
    arrival,
    behaviour,
    fishing,
    forecast,
    lanes,
    next_port,
    vessel_type,
)
from wakeline.plans import models, ports_sql, tracks_sql
from wakeline.plans.inputs import read_fixes, read_ports, read_reports
from wakeline.plans.inputs_sql import WITH_FIXES
from wakeline.sources.storage import StoragePath


def split(predictions_df, label_col):
    """Split the labelled predictions into training rows and held-out test rows."""
    rows = [
        row for row in collect_records(predictions_df) if row[label_col] is not None
    ]
    assert all(row["held_out"] == (row["mmsi"] % 5 == 0) for row in rows)
    return [row for row in rows if not row["held_out"]], [
        row for row in rows if row["held_out"]
    ]


def read_quality_metrics(spark, model_dir):
    return StoragePath(spark, f"{model_dir}/quality.json").read_json()


def test_vessel_type_classifier_beats_majority_class_baseline(
    spark, large_dir, tmp_path
):
    train_rows, test_rows = split(
        models.vessel_type_classifier(spark, large_dir, str(tmp_path)), "label"
    )
    majority_label = statistics.mode(row["label"] for row in train_rows)
    accuracy = statistics.mean(row["predicted"] == row["label"] for row in test_rows)
    baseline_accuracy = statistics.mean(
        majority_label == row["label"] for row in test_rows
    )
    assert accuracy >= baseline_accuracy + 0.25
    expected_metrics = {
        "tested_rows": len(test_rows),
        "accuracy": accuracy,
        "baseline_accuracy": baseline_accuracy,
    }
    assert read_quality_metrics(spark, tmp_path) == pytest.approx(expected_metrics)


def test_fishing_classifier_meets_f1_threshold(spark, large_dir):
    _, test_rows = split(models.fishing_activity_classifier(spark, large_dir), "label")
    assert all(
        0 <= row["probability"] <= 1 and row["predicted"] == (row["probability"] >= 0.5)
        for row in test_rows
    )
    confusion = Counter((row["label"], row["predicted"]) for row in test_rows)
    true_positives = confusion[True, True]
    assert (
        2
        * true_positives
        / (2 * true_positives + confusion[True, False] + confusion[False, True])
        >= 0.75
    )


def test_fishing_model_trains_on_bounded_sample_and_scores_all_fixes(
    spark, large_dir, tmp_path
):
    examples_df = fishing.fishing_examples(
        extract_detailed_fixes(read_reports(spark, large_dir))
    )
    run = fishing.FishingModel(str(tmp_path), max_examples=10_000).train_and_score(
        examples_df
    )
    assert StoragePath(spark, f"{tmp_path}/model.json").read_json()[
        "examples"
    ] == pytest.approx(10_000, rel=0.05)
    assert run.predictions.count() == read_fixes(spark, large_dir).count() > 50_000
    assert run.quality["f1"] >= 0.75


def test_forecast_beats_dead_reckoning_baseline(spark, large_dir):
    _, test_rows = split(
        models.position_forecast(spark, large_dir).filter("held_out"), "target_time"
    )
    held_out_fixes = sql_records(
        large_dir, f"{WITH_FIXES} FROM fixes WHERE mmsi % 5 = 0"
    )
    fixes_by_key = {(fix["mmsi"], fix["base_date_time"]): fix for fix in held_out_fixes}
    errors, baseline_errors = [], []
    for row in test_rows:
        fix = fixes_by_key[row["mmsi"], row["base_date_time"]]
        hours = (row["target_time"] - row["base_date_time"]).total_seconds() / 3600
        course = math.radians(fix["cog"] or 0)
        degrees = 0 if fix["cog"] is None else (fix["sog"] or 0) * hours / 60
        baseline = {
            "longitude": fix["longitude"]
            + degrees * math.sin(course) / math.cos(math.radians(fix["latitude"])),
            "latitude": fix["latitude"] + degrees * math.cos(course),
        }
        target, predicted = (
            {axis: row[f"{prefix}_{axis}"] for axis in baseline}
            for prefix in ("target", "predicted")
        )
        errors.append(distance_nm(predicted, target))
        baseline_errors.append(distance_nm(baseline, target))
    assert statistics.mean(errors) < 0.9 * statistics.mean(baseline_errors)


def test_arrival_estimates_beat_median_baseline(spark, sample_dir):
    predictions_df = models.arrival_time_estimate(spark, sample_dir)
    under_way_sql = f"""{ports_sql.WITH_VOYAGES}
        SELECT mmsi, base_date_time, to_port, date_diff('second', base_date_time, arrival) AS remaining_seconds
        FROM fixes JOIN voyages USING (mmsi)
        WHERE unbroken AND base_date_time > departure AND base_date_time < arrival"""
    assert_matches_sql(
        predictions_df.drop("held_out", "predicted_seconds"), sample_dir, under_way_sql
    )
    train_rows, test_rows = split(predictions_df, "remaining_seconds")
    median = statistics.median(row["remaining_seconds"] for row in train_rows)
    mae = statistics.mean(
        abs(row["predicted_seconds"] - row["remaining_seconds"]) for row in test_rows
    )
    assert mae <= 0.7 * statistics.mean(
        abs(median - row["remaining_seconds"]) for row in test_rows
    )


def test_next_port_model_beats_most_frequent_destination_baseline(spark, large_dir):
    train_rows, test_rows = split(
        models.next_port_prediction(spark, large_dir), "to_port"
    )
    assert all(
        row["predicted_port"] not in (None, row["from_port"])
        for row in train_rows + test_rows
    )
    departures = group_by(train_rows, lambda row: row["from_port"])
    baseline = {
        port: min(statistics.multimode(row["to_port"] for row in rows))
        for port, rows in departures.items()
    }
    accuracy = statistics.mean(
        row["predicted_port"] == row["to_port"] for row in test_rows
    )
    assert (
        accuracy
        >= statistics.mean(
            baseline.get(row["from_port"]) == row["to_port"] for row in test_rows
        )
        + 0.05
    )


def test_next_port_model_handles_origin_unseen_in_training(spark, tmp_path):
    voyages_df = spark.createDataFrame(
        [(1, 0, 7, 8), (5, 0, 8, 9), (10, 0, 9, 7)],
        ["mmsi", "departure", "from_port", "to_port"],
    )
    run = next_port.NextPortModel(str(tmp_path)).train_and_score(
        next_port.departure_examples(voyages_df)
    )
    assert_rows(
        run.predictions.select("mmsi", "predicted_port"), [(1, 8), (5, 7), (10, 7)]
    )


def test_behaviour_clusters_have_low_within_cluster_variance(spark, sample_dir):
    clustered_df = models.vessel_behaviour_clusters(spark, sample_dir)
    profiles_sql = f"""{WITH_FIXES} SELECT mmsi, avg(sog) AS mean_sog, stddev_pop(sog) AS sd_sog,
                   avg((sog < 1)::INT) AS still_share FROM fixes GROUP BY mmsi HAVING count(sog) >= 30"""
    assert_matches_sql(clustered_df.drop("cluster"), sample_dir, profiles_sql)
    rows = np.array(clustered_df.drop("mmsi").collect())
    points = (rows[:, :3] - rows[:, :3].mean(0)) / rows[:, :3].std(0)
    clusters = rows[:, 3].astype(int)
    assert set(clusters) == set(range(6))
    centroids = np.array([points[clusters == cluster].mean(0) for cluster in range(6)])
    assert (
        np.mean(((points[:, None] - centroids) ** 2).sum(2).argmin(1) == clusters)
        >= 0.95
    )
    assert ((points - centroids[clusters]) ** 2).sum() <= 0.3 * (points**2).sum()


@pytest.mark.parametrize("speeds", [(), (0.1, 0.1, 0.1), (0.1, 0.1, 9)])
def test_vessels_with_identical_features_share_a_cluster(spark, tmp_path, speeds):
    fixes_df = spark.createDataFrame(
        list(enumerate(map(float, speeds))) * 30, "mmsi BIGINT, sog DOUBLE"
    )
    clustered_df = behaviour.cluster_vessels(fixes_df, str(tmp_path))
    assert_rows(
        clustered_df.select("mmsi", "cluster"),
        [(mmsi, int(sog > 1)) for mmsi, sog in enumerate(speeds)],
    )


@pytest.mark.parametrize(
    ("model", "examples", "field"),
    [
        (vessel_type.VesselTypeModel, vessel_type.vessel_examples, "vessel_type"),
        (fishing.FishingModel, fishing.fishing_examples, "nav_status"),
    ],
)
def test_predictions_ignore_held_out_labels_names_and_partitioning(
    spark, odd_dir, tmp_path, model, examples, field
):
    reports_df = read_reports(spark, odd_dir)
    modified_df = with_columns(
        reports_df,
        vessel_name="'x'",
        **{field: f"IF(try_cast(mmsi AS BIGINT) % 5 = 0, '7', {field})"},
    )
    run_a = model(str(tmp_path / "a")).train_and_score(
        examples(extract_detailed_fixes(reports_df))
    )
    run_b = model(str(tmp_path / "b")).train_and_score(
        examples(extract_detailed_fixes(modified_df.repartition(3)))
    )
    assert_rows(run_a.predictions.drop("label"), run_b.predictions.drop("label"))
    with pytest.raises(FileExistsError):
        model(str(tmp_path / "a")).train(examples(extract_detailed_fixes(reports_df)))


@pytest.mark.parametrize("status", ["0", None])
def test_fishing_model_predicts_false_without_positive_training_labels(
    spark, tmp_path, status
):
    reports_df = table(
        spark,
        "daily_reports",
        numbered(
            [report(1, 0, 0, 0, nav_status=status), report(5, 0, 0, 0, nav_status=7)]
        ),
    )
    run = fishing.FishingModel(str(tmp_path)).train_and_score(
        fishing.fishing_examples(extract_detailed_fixes(reports_df))
    )
    assert_rows(run.predictions.select("probability", "predicted"), [(0.0, False)] * 2)


def test_forecast_targets_correct_fix_and_does_not_leak_future_data(
    spark, odd_dir, tmp_path
):
    fixes_df = read_fixes(spark, odd_dir)
    model = forecast.ForecastModel(str(tmp_path))
    scored_df = model.train_and_score(forecast.forecast_examples(fixes_df)).predictions

    expected = []
    for track in group_by(
        sql_records(odd_dir, f"{WITH_FIXES} FROM legs ORDER BY second"),
        lambda fix: fix["mmsi"],
    ).values():
        for i, fix in enumerate(track):
            legs = takewhile(lambda leg: leg["continuous"], track[i:])
            if last_leg := next(
                (
                    leg
                    for leg in legs
                    if leg["second"] + leg["seconds"] >= fix["second"] + 1800
                ),
                None,
            ):
                expected.append(
                    (
                        fix["mmsi"],
                        fix["base_date_time"],
                        last_leg["next_time"],
                        last_leg["next_longitude"],
                    )
                )
    valid_df = scored_df.filter(
        "abs(predicted_longitude) <= 180 AND abs(predicted_latitude) <= 90"
    )
    assert_rows(valid_df.select(*FIX_KEY, "target_time", "target_longitude"), expected)

    after_cutoff = "base_date_time > TIMESTAMP '2025-01-01 00:10:00Z'"
    modified_df = with_columns(
        fixes_df,
        latitude=f"latitude - IF({after_cutoff}, 0.001, 0)",
        sog=f"IF({after_cutoff}, 3, sog)",
    )
    rescored_df = model.score(forecast.forecast_examples(modified_df))
    columns = [*FIX_KEY, "predicted_longitude", "predicted_latitude"]
    assert_rows(
        rescored_df.filter(f"NOT {after_cutoff}").select(columns),
        scored_df.filter(f"NOT {after_cutoff}").select(columns),
    )


def test_arrival_features_do_not_leak_future_data(spark, sample_dir):
    fixes_df = read_fixes(spark, sample_dir)
    ports_df = read_ports(spark, sample_dir)
    examples_df = arrival.arrival_examples(fixes_df, ports_df)
    cutoff = (
        examples_df.filter("remaining_seconds > 3600")
        .selectExpr("median(unix_seconds(base_date_time))")
        .first()[0]
    )
    up_to_cutoff = f"unix_seconds(base_date_time) <= {cutoff}"
    modified_df = with_columns(
        fixes_df, sog=f"IF({up_to_cutoff}, sog, 3)", cog=f"IF({up_to_cutoff}, cog, 17)"
    )
    assert_rows(
        arrival.arrival_examples(modified_df, ports_df).filter(up_to_cutoff),
        examples_df.filter(up_to_cutoff),
    )


def test_next_port_prediction_does_not_leak_current_or_future_voyages(spark, tmp_path):
    def build_examples(*port_ids):
        voyages = [
            (mmsi, i, *route)
            for mmsi in (1, 5)
            for i, route in enumerate(zip(port_ids, port_ids[1:]))
        ]
        columns = ["mmsi", "departure", "from_port", "to_port"]
        return next_port.departure_examples(spark.createDataFrame(voyages, columns))

    model = next_port.NextPortModel(str(tmp_path))
    model.train(build_examples(7, 8, 7, 8, 7))
    original_df, diverted_df = (
        model.score(build_examples(7, 8, 7, *rest)).filter("departure <= 2")
        for rest in ((8, 7), (9, 7, 9))
    )
    assert_rows(diverted_df.drop("to_port"), original_df.drop("to_port"))


def simulate_convoy(route, vessel_count, first_id=100):
    """Generate reports for cargo ships sailing one route an hour apart, each slightly north of the previous ship."""
    rng, rows = random.Random(8), []
    for i in range(vessel_count):
        rows += simulate_track(
            first_id + i,
            [(hour + i, x, y + 0.001 * i) for hour, x, y in route],
            240,
            rng,
            vessel_type="70",
        )
    return rows


def test_forecast_learns_large_residuals(spark, tmp_path):
    # These vessels travel at 12 knots but report a speed of 2.
    rows = [
        report(mmsi, t, t / 18_000, mmsi / 10, sog=2.0)
        for mmsi in (1, 2, 5)
        for t in range(0, 7200, 600)
    ]
    examples_df = forecast.forecast_examples(
        extract_fixes(table(spark, "daily_reports", numbered(rows)))
    )
    assert (
        forecast.ForecastModel(str(tmp_path))
        .train_and_score(examples_df)
        .quality["mean_error_nm"]
        < 0.1
    )


def test_wrong_way_and_speeding_vessels_have_highest_anomaly_scores(spark, tmp_path):
    rows = simulate_convoy([(0, 0.01, 0.1), (4, 0.81, 0.1)], 30)
    rows += simulate_convoy(
        [(0, 0.81, 0.1), (4, 0.01, 0.1)], 1, first_id=1
    ) + simulate_convoy([(0, 0.01, 0.1), (1.2, 0.81, 0.1)], 1, first_id=2)
    rows.append(report(3, 0, 0.1, 0.1, sog=None))
    fixes_df = extract_detailed_fixes(table(spark, "daily_reports", numbered(rows)))
    scores_df = anomalies.anomaly_scores(with_vessel_group(fixes_df), str(tmp_path))
    by_vessel = {row["mmsi"]: row for row in collect_records(scores_df)}
    assert by_vessel.pop(3)["score"] is None
    # Each of the four areas has 31 observations from other vessels, none matching the outlier. Of all 127 other
    # observations, 123 match the wrong-way vessel's speed and 3 match the speeding vessel's (its own, in other areas).
    for mmsi, speed_matches, unusual_share in ((1, 123, 0), (2, 3, 1)):
        row, probability = (
            by_vessel.pop(mmsi),
            (speed_matches + 1) / (127 + 8) / 8 * (8 / (31 + 8)) ** 2,
        )
        assert (row["score"], row["unusual_share"]) == pytest.approx(
            (-math.log2(probability), unusual_share)
        )
    assert max(row["score"] for row in by_vessel.values()) < 1


def test_route_across_antimeridian_splits_into_two_lanes_at_turn(spark):
    rows = simulate_convoy(
        [(0, 179.7, 0), (2, 180.1, 0), (4, 180.1, 0.4)], 10
    ) + simulate_convoy([(0, 180.1, 0.4), (3, 179.7, 0)], 1, first_id=1)
    ports_df = table(
        spark, "ports", [(1, "A", 179.7, 0.0, 1.5), (2, "B", -179.9, 0.4, 1.5)]
    )
    network_df = lanes.lane_network(
        extract_fixes(table(spark, "daily_reports", numbered(rows))), ports_df
    )
    eastbound, northbound = sorted(network_df.collect())
    assert (eastbound.from_waypoint, eastbound.to_waypoint, northbound.to_waypoint) == (
        "port:1",
        northbound.from_waypoint,
        "port:2",
    )
    assert (northbound.from_longitude, northbound.from_latitude) == pytest.approx(
        (-179.9, 0), abs=0.02
    )
    assert all(abs(point.latitude - 0.004) < 0.006 for point in eastbound.centre_line)
    assert (eastbound.width_nm, northbound.width_nm) == pytest.approx(
        (0.54, 0), abs=0.15
    )
    for lane in (eastbound, northbound):
        assert (lane.passages, lane.vessels) == (10, 10)
        assert (lane.length_nm, lane.mean_sog) == pytest.approx((24, 12), rel=0.05)


def test_distant_vessels_do_not_affect_lanes(spark):
    rows = simulate_convoy([(0, 10, 0), (2, 10.4, 0), (4, 10.4, 0.4)], 4)
    rows += [report(1000 + i, 0, -100 + i / 100, 40) for i in range(3600)]
    ports_df = table(
        spark, "ports", [(1, "A", 10.0, 0.0, 1.5), (2, "B", 10.4, 0.4, 1.5)]
    )
    network_df = lanes.lane_network(
        extract_fixes(table(spark, "daily_reports", numbered(rows))), ports_df
    )
    assert_rows(network_df.select("vessels"), [(4,), (4,)])


def test_normal_traffic_lanes_are_direct_and_narrow(spark, sample_dir):
    network = collect_records(models.shipping_lane_network(spark, sample_dir))
    assert network
    for lane in network:
        direct_nm = distance_nm(lane["centre_line"][0], lane["centre_line"][-1])
        assert (
            direct_nm * 0.999 <= lane["length_nm"] <= 2 * direct_nm
            and 0 <= lane["width_nm"] < direct_nm
        )
        assert (
            lane["passages"] >= lane["vessels"] >= lanes.MIN_VESSELS
            and lane["mean_sog"] >= lanes.TRANSIT_KNOTS
        )


def test_anomaly_scores_cover_all_segments_with_low_anomaly_rate(spark, sample_dir):
    scores_df = models.track_anomaly_scores(spark, sample_dir)
    segments_sql = f"SELECT mmsi, segment_no FROM ({tracks_sql.TRACK_SEGMENTS})"
    assert_matches_sql(scores_df.select("mmsi", "segment_no"), sample_dir, segments_sql)
    rows = collect_records(scores_df.filter("score IS NOT NULL"))
    assert all(0 <= row["score"] <= row["peak_score"] + 1e-9 for row in rows)
    assert statistics.mean(row["unusual_share"] for row in rows) < 0.2
