"""A five-agent history with exactly computed expected scores, written as the six stored tables.

The people, bookings and leads are made up for the test.
"""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import SparkSession

from astrorank.sources import schemas

T0 = datetime(2081, 3, 1, 12, 0, tzinfo=timezone.utc)

AGENTS = [
    (1, "Ada", "Stone", 5.0, 10),
    (2, "Ben", "Ortiz", 4.0, 20),
    (3, "Cy", "Park", 4.0, 5),
    (4, "Di", "Quinn", 4.5, 2),
    (5, "Ed", "Rao", 4.5, 2),
]

# (AssignmentID, AgentID, method, source, booking or None); a booking is
# (status, destination, location, revenue).  Agent 99 is not on the roster.
HISTORY = [
    (1, 1, "Phone Call", "Organic", ("Confirmed", "Mars", "North", "100.00")),
    (2, 1, "Phone Call", "Organic", ("Cancelled", "Mars", "North", "500.00")),
    (3, 1, "Text", "Bought", ("Confirmed", "Europa", "South", "300.00")),
    (4, 1, "Text", "Organic", None),
    (5, 2, "Phone Call", "Organic", ("Confirmed", "Mars", "North", "200.00")),
    (6, 2, "Text", "Bought", ("Pending", "Titan", "South", None)),
    (7, 2, "Phone Call", "Bought", ("Confirmed", "Mars", "South", "400.00")),
    (8, 3, "Phone Call", "Organic", ("Cancelled", "Mars", "North", None)),
    (9, 3, "Text", "Bought", ("Cancelled", "Titan", "South", "50.00")),
    (10, 99, "Phone Call", "Organic", ("Confirmed", "Mars", "North", "600.00")),
]

LEADS = {
    "A": ("Phone Call", "Organic", "Mars", "North"),
    "B": ("Text", "Bought", "Titan", "South"),
    "C": ("Phone Call", "Organic", "Pluto", "Nowhere"),
}

# Lead -> [(AgentRank, AgentID, destination, communication, lead source, location, baseline, final)].
EXPECTED = {
    "A": [(1, 2, 85.00, 100.00, 66.67, 100.00, 94.00, 89.75), (2, 1, 40.00, 50.00, 33.33, 70.00, 76.67, 54.67),
          (3, 4, 30.0, 30.0, 30.0, 30.0, 28.50, 29.63), (4, 5, 30.0, 30.0, 30.0, 30.0, 28.50, 29.63),
          (5, 3, 0.0, 0.0, 0.0, 0.0, 27.75, 6.94)],
    "B": [(1, 1, 30.00, 100.00, 87.50, 100.00, 76.67, 74.79), (2, 2, 30.00, 0.00, 75.00, 70.00, 94.00, 52.75),
          (3, 4, 30.0, 30.0, 30.0, 30.0, 28.50, 29.63), (4, 5, 30.0, 30.0, 30.0, 30.0, 28.50, 29.63),
          (5, 3, 30.00, 0.00, 0.00, 0.00, 27.75, 14.44)],
    "C": [(1, 2, 30.00, 100.00, 66.67, 30.00, 94.00, 65.50), (2, 1, 30.00, 50.00, 33.33, 30.00, 76.67, 46.17),
          (3, 4, 30.0, 30.0, 30.0, 30.0, 28.50, 29.63), (4, 5, 30.0, 30.0, 30.0, 30.0, 28.50, 29.63),
          (5, 3, 30.00, 0.00, 0.00, 30.00, 27.75, 18.94)],
}

# AgentID -> (TotalAssignments, ConfirmedBookings, CancelledBookings, ConversionRate, AvgRevenuePerBooking)
EXPECTED_OVERALL = {
    1: (4, 2, 1, 50.00, 200.00), 2: (3, 2, 0, 66.67, 300.00), 3: (2, 0, 2, 0.00, 0.00),
    4: (0, 0, 0, 0.00, 0.00), 5: (0, 0, 0, 0.00, 0.00),
}


def agent_rows(agents=AGENTS):
    return [(i, f, l, f"{f.lower()}@example.test", "Agent", "Sales", "Manager", f"LIC-{i}", y, r)
            for i, f, l, r, y in agents]


def history_rows(history=HISTORY, extra_bookings=()):
    assignments, bookings = [], []
    for k, (aid, agent, method, source, booking) in enumerate(history):
        assignments.append((aid, agent, f"Customer {aid}", method, source, T0.replace(day=1 + k)))
        if booking:
            status, dest, loc, rev = booking
            bookings.append((aid, status, dest, loc, Decimal(rev) if rev else None, "Package", T0.replace(day=2 + k)))
    return assignments, bookings + list(extra_bookings)


def lead_rows(leads=LEADS, names=None):
    names = names or {}
    return [(n + 1, names.get(key, f"Lead {key}"), *ctx, T0.replace(month=4)) for n, (key, ctx) in
            enumerate(sorted(leads.items()))]


def write_tables(spark: SparkSession, folder: str, agents=None, assignments=None, bookings=None, leads=None,
                 changes=None, dump_lines=None) -> str:
    default_assignments, default_bookings = history_rows()
    data = {
        "space_travel_agents": agents if agents is not None else agent_rows(),
        "assignment_history": assignments if assignments is not None else default_assignments,
        "bookings": bookings if bookings is not None else default_bookings,
        "leads": leads if leads is not None else lead_rows(),
        "booking_status_changes": changes or [],
        "history_dump_lines": dump_lines or [],
    }
    for name, rows in data.items():
        schema, _ = schemas.TABLES[name]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
