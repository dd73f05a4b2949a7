-- Per non-null Destination: the largest figures any agent (roster or not) reached for it.
WITH s AS (
    SELECT a.AgentID, b.Destination AS Destination,
           CAST(count(*) AS BIGINT) AS TotalAttempts,
           CAST(count(CASE WHEN b.BookingStatus = 'Confirmed' THEN 1 END) AS BIGINT) AS ConfirmedCount,
           ((20000 * count(CASE WHEN b.BookingStatus = 'Confirmed' THEN 1 END) + count(*)) // (2 * count(*))) / 100.0 AS DestConversionRate,
           coalesce(CAST(sum(CASE WHEN b.BookingStatus = 'Confirmed' THEN b.TotalRevenue END) AS DOUBLE)
                    / nullif(count(CASE WHEN b.BookingStatus = 'Confirmed' THEN b.TotalRevenue END), 0), 0.0) AS AvgDestRevenue
    FROM assignment_history a JOIN bookings b ON b.AssignmentID = a.AssignmentID
    GROUP BY a.AgentID, b.Destination
)
SELECT Destination, max(DestConversionRate) AS MaxDestConv, max(AvgDestRevenue) AS MaxDestRev, max(ConfirmedCount) AS MaxDestCount
FROM s WHERE Destination IS NOT NULL GROUP BY Destination
