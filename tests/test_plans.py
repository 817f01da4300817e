"""Physical plans: pushdown, pruning, broadcast of the small dimension, top-k, no row-at-a-time Python."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from sensorlake.operators import discovery as D
from sensorlake.operators import history as H
from sensorlake.plans import history as hi
from sensorlake.plans import portal as po
from sensorlake.plans import realtime as rt
from sensorlake.sources.history import with_load_columns


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_top_k_is_take_ordered(spark, folder):
    for job in (rt.top_sensors_job, rt.latest_readings_job, rt.top_sensor_instants_job):
        assert "TakeOrderedAndProject" in plan_text(job(spark, folder))


def test_points_are_broadcast(spark, folder):
    assert "BroadcastHashJoin" in plan_text(rt.readings_enriched_job(spark, folder))
    assert "BroadcastHashJoin" in plan_text(hi.district_hourly_flow_job(spark, folder))


def test_month_filter_is_pushed_to_the_scan(spark, folder):
    history = spark.read.parquet(f"{folder}/traffic_history.parquet")
    text = plan_text(with_load_columns(history.where(F.col("zip_name") == "07-2025.zip")))
    assert "PushedFilters" in text and "EqualTo(zip_name,07-2025.zip)" in text


def test_scan_reads_only_needed_columns(spark, folder):
    text = plan_text(H.daily_sensor_summary(with_load_columns(spark.read.parquet(f"{folder}/traffic_history.parquet"))))
    schema_line = next(line for line in text.splitlines() if "ReadSchema" in line)
    assert "carga" not in schema_line and "vmed" not in schema_line and "intensidad" in schema_line


def test_history_aggregations_are_partial_before_the_shuffle(spark, folder):
    text = plan_text(hi.history_daily_sensor_summary_job(spark, folder))
    assert text.count("HashAggregate") >= 2 and "Exchange" in text


ANALYTICS = [rt.minute_area_level_summary_job, rt.recent_area_summary_job, rt.top_sensors_job,
             rt.congestion_episodes_job, rt.stale_sensor_readings_job, rt.readings_enriched_job,
             hi.history_rolling_hour_flow_job, hi.history_coverage_gaps_job, hi.top_sensors_per_district_job]


@pytest.mark.parametrize("job", ANALYTICS, ids=lambda j: j.__name__)
def test_no_row_at_a_time_python(spark, folder, job):
    text = plan_text(job(spark, folder))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_crawl_levels_are_cut_before_the_shuffle(spark):
    found = spark.range(10_000).selectExpr("id % 3 start_url", "id q")
    text = plan_text(D.first_queued(found, D.MAX_CRAWL_PAGES))
    assert text.index("WindowGroupLimit") < text.index("Exchange")


def test_pages_are_not_shuffled(spark, folder):
    text = plan_text(po.page_links_job(spark, folder))
    before = [part for part in text.split("\n\n") if "Exchange" in part.split("\n")[0]]
    assert before and not any("html" in part for part in before)
