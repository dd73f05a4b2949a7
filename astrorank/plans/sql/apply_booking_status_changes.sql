-- Bookings with each assignment's current change applied (status and revenue, nulls included),
-- plus one row per changed assignment that has no booking row.
WITH changes AS (SELECT DISTINCT * FROM booking_status_changes), current AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY AssignmentID ORDER BY ChangedAt DESC, ChangeID DESC) AS n
        FROM changes
    ) WHERE n = 1
)
SELECT b.AssignmentID,
       CASE WHEN c.AssignmentID IS NOT NULL THEN c.BookingStatus ELSE b.BookingStatus END AS BookingStatus,
       b.Destination, b.LaunchLocation,
       CASE WHEN c.AssignmentID IS NOT NULL THEN c.TotalRevenue ELSE b.TotalRevenue END AS TotalRevenue,
       b.PackageName, b.BookedDateTime
FROM bookings b LEFT JOIN current c ON c.AssignmentID = b.AssignmentID
UNION ALL
SELECT c.AssignmentID, c.BookingStatus, NULL, NULL, c.TotalRevenue, NULL, NULL
FROM current c WHERE NOT EXISTS (SELECT 1 FROM bookings b WHERE b.AssignmentID = c.AssignmentID)
