-- Per AssignmentID in the change feed: the change with the latest ChangedAt (ties to the highest ChangeID)
-- and the number of distinct changes.
WITH changes AS (SELECT DISTINCT * FROM booking_status_changes), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY AssignmentID ORDER BY ChangedAt DESC, ChangeID DESC) AS n,
           count(*) OVER (PARTITION BY AssignmentID) AS Changes
    FROM changes
)
SELECT AssignmentID, ChangeID, BookingStatus, TotalRevenue, ChangedAt, CAST(Changes AS BIGINT) AS Changes
FROM ranked WHERE n = 1
