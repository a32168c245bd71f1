"""Batch plans stay on the JVM, never pair rows, and never window the whole input."""

import pytest

from eventkit.plans import enrichment, rides, shapes

JOBS = [
    (rides, "popular_places"), (rides, "long_ride_alerts"), (rides, "ride_sequence_status"),
    (rides, "alerts_vs_timeouts"), (rides, "ride_durations"), (rides, "ride_quality_daily"),
    (rides, "ride_matches"), (rides, "driver_shift_summary"), (rides, "cell_dwell_times"),
    (enrichment, "lookup_enrichment"), (enrichment, "changelog_enrichment"), (enrichment, "latest_values"),
    (enrichment, "out_of_order_records"), (enrichment, "hot_keys_approx"), (shapes, "shape_summary"),
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", JOBS)
def test_plan_shape(spark, data_dir, module, name):
    plan = plan_text(getattr(module, name)(spark, str(data_dir / "sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    for line in plan.splitlines():
        if "windowspecdefinition(" in line:
            first = line.split("windowspecdefinition(", 1)[1].split(",", 1)[0]
            unpartitioned = " ASC" in first or " DESC" in first or first.startswith("specifiedwindowframe")
            # Only the per-range summaries of the ordered scans (one row per range) may be unpartitioned.
            assert not unpartitioned or first.startswith("_range"), line


def window_keys(plan: str) -> list[tuple[list[str], str]]:
    """(partition keys, first order key) of every window in a plan, names only."""
    out = []
    for line in plan.splitlines():
        if "windowspecdefinition(" not in line:
            continue
        args = line.split("windowspecdefinition(", 1)[1].split(", ")
        keys = []
        for arg in args:
            if " ASC" in arg or " DESC" in arg:
                out.append((keys, arg.split("#", 1)[0].strip("(")))
                break
            keys.append(arg.split("#", 1)[0])
    return out


@pytest.mark.parametrize("name", ["long_ride_alerts", "ride_sequence_status", "alerts_vs_timeouts", "ride_durations"])
def test_ride_windows_are_split_by_time_bucket(spark, data_dir, name):
    plan = plan_text(getattr(rides, name)(spark, str(data_dir / "sf0.001")))
    for keys, order in window_keys(plan):
        # A window on the ride alone only runs over one summary row per bucket.
        assert keys != ["ride_id"] or order == "_b", (keys, order)


def test_scan_pushes_filters_and_prunes_columns(spark, data_dir):
    df = rides.ride_cleansing(spark, str(data_dir / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [" in plan
    assert "passenger_cnt" not in plan.split("ReadSchema:", 1)[1].split("\n", 1)[0]


def test_only_labels_use_python(spark, data_dir):
    plan = plan_text(shapes.shape_labels(spark, str(data_dir / "sf0.001")))
    assert "ArrowEvalPython" in plan


def test_scale_settings_size_partitions_to_the_input():
    from eventkit.session import scale_settings

    small = scale_settings(10 * 1024**3, cores=64)
    assert small["spark.sql.shuffle.partitions"] == "128"
    big = scale_settings(100 * 1024**4, cores=8000)
    assert big["spark.sql.shuffle.partitions"] == "409600"
    mid = scale_settings(1024**4, cores=800)
    assert mid["spark.sql.shuffle.partitions"] == "4096"
