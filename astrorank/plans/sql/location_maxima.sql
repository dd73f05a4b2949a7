-- Per non-null LaunchLocation: the largest figures any agent (roster or not) reached for it.
WITH s AS (
    SELECT a.AgentID, b.LaunchLocation AS LaunchLocation,
           CAST(count(*) AS BIGINT) AS TotalAttempts,
           CAST(count(CASE WHEN b.BookingStatus = 'Confirmed' THEN 1 END) AS BIGINT) AS ConfirmedCount,
           ((20000 * count(CASE WHEN b.BookingStatus = 'Confirmed' THEN 1 END) + count(*)) // (2 * count(*))) / 100.0 AS LocConversionRate
    FROM assignment_history a JOIN bookings b ON b.AssignmentID = a.AssignmentID
    GROUP BY a.AgentID, b.LaunchLocation
)
SELECT LaunchLocation, max(LocConversionRate) AS MaxLocConv, max(ConfirmedCount) AS MaxLocCount
FROM s WHERE LaunchLocation IS NOT NULL GROUP BY LaunchLocation
