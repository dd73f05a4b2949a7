"""Stored booking versions: each source folder keeps its own, and re-applying a feed changes nothing."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from astrorank.operators import changes
from astrorank.plans import maintenance
from astrorank.sources.schemas import TABLES
from tests.frames import assert_same_rows


def test_booking_versions_of_one_source_never_mix_into_another(spark, data_dir):
    first, second = f"{data_dir}/sf0.001", f"{data_dir}/odd"
    if not os.path.isdir(second):
        pytest.skip("no odd tables next to the scale factors")
    maintenance.apply_booking_status_changes(spark, first)
    stored = maintenance.apply_booking_status_changes(spark, second)
    fresh = maintenance.applied_bookings(spark, second)
    assert_same_rows(stored.toPandas(), fresh.toPandas())


def test_reapplying_the_feed_leaves_the_stored_bookings_unchanged(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    once = maintenance.apply_booking_status_changes(spark, folder).toPandas()
    twice = maintenance.apply_booking_status_changes(spark, folder).toPandas()
    assert_same_rows(twice, once)


def test_new_bookings_appear_and_late_changes_do_not_win(spark, scratch_dir):
    agents = spark.createDataFrame([], TABLES["space_travel_agents"][0])
    history = spark.createDataFrame([], TABLES["assignment_history"][0])

    def folder(name, bookings, changes):
        base = f"{scratch_dir}/{name}"
        tables = {"space_travel_agents": agents, "assignment_history": history,
                  "bookings": spark.createDataFrame(
                      [dict(AssignmentID=i, BookingStatus="Pending") for i in bookings], TABLES["bookings"][0]),
                  "booking_status_changes": spark.createDataFrame(
                      [dict(ChangeID=c, AssignmentID=a, BookingStatus=s, ChangedAt=datetime(2081, 3, day))
                       for c, a, s, day in changes], TABLES["booking_status_changes"][0])}
        for table, rows in tables.items():
            rows.write.parquet(f"{base}/{table}.parquet")
        return base

    root = f"{scratch_dir}/versions"
    maintenance.apply_booking_status_changes(spark, folder("a", [1], [(1, 1, "Confirmed", 10)]), root)
    second = maintenance.apply_booking_status_changes(spark, folder("b", [1, 2], [(2, 1, "Cancelled", 5)]), root)
    assert {r.AssignmentID: r.BookingStatus for r in second.collect()} == {1: "Confirmed", 2: "Pending"}


def test_more_bookings_take_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(changes, "ROWS_PER_TASK", 100, raising=False)
    bookings = spark.range(5000).selectExpr("id AS AssignmentID", "'Pending' AS BookingStatus", "'Mars' AS Destination", *[
        f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in TABLES["bookings"][0]
        if f.name not in ("AssignmentID", "BookingStatus", "Destination")])
    feed = spark.range(4000, 6000).selectExpr("id AS AssignmentID", "id AS ChangeID", "'Confirmed' AS BookingStatus",
                                              "CAST(1 AS DECIMAL(18, 2)) AS TotalRevenue", "TIMESTAMP '2081-03-01' AS ChangedAt")
    updated = changes.apply_changes(bookings, changes.latest_changes(feed))
    found = {(r.BookingStatus, r.Destination): r.n for r in updated.groupBy("BookingStatus", "Destination").agg(F.count("*").alias("n")).collect()}
    assert found == {("Pending", "Mars"): 4000, ("Confirmed", "Mars"): 1000, ("Confirmed", None): 1000}
    assert updated.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 300
