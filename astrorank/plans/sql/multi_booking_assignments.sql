-- Assignments with two or more booking rows: all rows and distinct rows (nulls equal).
WITH per_row AS (
    SELECT AssignmentID, BookingStatus, Destination, LaunchLocation, TotalRevenue, PackageName, BookedDateTime,
           count(*) AS n
    FROM bookings GROUP BY ALL
)
SELECT AssignmentID, CAST(sum(n) AS BIGINT) AS BookingRows, CAST(count(*) AS BIGINT) AS DistinctRows
FROM per_row GROUP BY AssignmentID HAVING sum(n) >= 2
