"""Declared schemas of the routing tables.

Tables are always read with these schemas, never inferred, so that a file with
a drifting type fails at the scan instead of silently changing a result.
"""

from pyspark.sql import types as T

AGENTS = T.StructType(
    [
        T.StructField("AgentID", T.LongType()),
        T.StructField("FirstName", T.StringType()),
        T.StructField("LastName", T.StringType()),
        T.StructField("Email", T.StringType()),
        T.StructField("JobTitle", T.StringType()),
        T.StructField("DepartmentName", T.StringType()),
        T.StructField("ManagerName", T.StringType()),
        T.StructField("SpaceLicenseNumber", T.StringType()),
        T.StructField("YearsOfService", T.IntegerType()),
        T.StructField("AverageCustomerServiceRating", T.DoubleType()),
    ]
)

ASSIGNMENTS = T.StructType(
    [
        T.StructField("AssignmentID", T.LongType()),
        T.StructField("AgentID", T.LongType()),
        T.StructField("CustomerName", T.StringType()),
        T.StructField("CommunicationMethod", T.StringType()),
        T.StructField("LeadSource", T.StringType()),
        T.StructField("AssignedDateTime", T.TimestampType()),
    ]
)

BOOKINGS = T.StructType(
    [
        T.StructField("AssignmentID", T.LongType()),
        T.StructField("BookingStatus", T.StringType()),
        T.StructField("Destination", T.StringType()),
        T.StructField("LaunchLocation", T.StringType()),
        T.StructField("TotalRevenue", T.DecimalType(18, 2)),
        T.StructField("PackageName", T.StringType()),
        T.StructField("BookedDateTime", T.TimestampType()),
    ]
)

STATUS_CHANGES = T.StructType(
    [
        T.StructField("ChangeID", T.LongType()),
        T.StructField("AssignmentID", T.LongType()),
        T.StructField("BookingStatus", T.StringType()),
        T.StructField("TotalRevenue", T.DecimalType(18, 2)),
        T.StructField("ChangedAt", T.TimestampType()),
    ]
)

LEADS = T.StructType(
    [
        T.StructField("LeadID", T.LongType()),
        T.StructField("CustomerName", T.StringType()),
        T.StructField("CommunicationMethod", T.StringType()),
        T.StructField("LeadSource", T.StringType()),
        T.StructField("Destination", T.StringType()),
        T.StructField("LaunchLocation", T.StringType()),
        T.StructField("ReceivedAt", T.TimestampType()),
    ]
)

DUMP_LINES = T.StructType(
    [
        T.StructField("DumpFile", T.StringType()),
        T.StructField("LineNo", T.LongType()),
        T.StructField("Line", T.StringType()),
    ]
)

# Table name -> (schema, key column or None).  Names follow the source system.
TABLES = {
    "space_travel_agents": (AGENTS, "AgentID"),
    "assignment_history": (ASSIGNMENTS, "AssignmentID"),
    "bookings": (BOOKINGS, None),
    "booking_status_changes": (STATUS_CHANGES, None),
    "leads": (LEADS, None),
    "history_dump_lines": (DUMP_LINES, None),
}

AGENT_COLUMNS = [f.name for f in AGENTS.fields]
ASSIGNMENT_COLUMNS = [f.name for f in ASSIGNMENTS.fields]
BOOKING_COLUMNS = [f.name for f in BOOKINGS.fields]
LEAD_COLUMNS = [f.name for f in LEADS.fields]

# The four values of a lead that drive its ranking, in the order they are reported.
CONTEXT_COLUMNS = ["CommunicationMethod", "LeadSource", "Destination", "LaunchLocation"]
