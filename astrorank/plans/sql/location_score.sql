-- Per roster agent and non-null LaunchLocation with history: the unrounded sub-score scaled by the
-- value's maxima (null when a maximum is 0) and the displayed score, rounded half up or 30.
WITH s AS (
    SELECT a.AgentID, b.LaunchLocation AS LaunchLocation,
           CAST(count(*) AS BIGINT) AS TotalAttempts,
           CAST(count(CASE WHEN b.BookingStatus = 'Confirmed' THEN 1 END) AS BIGINT) AS ConfirmedCount,
           ((20000 * count(CASE WHEN b.BookingStatus = 'Confirmed' THEN 1 END) + count(*)) // (2 * count(*))) / 100.0 AS LocConversionRate
    FROM assignment_history a JOIN bookings b ON b.AssignmentID = a.AssignmentID
    GROUP BY a.AgentID, b.LaunchLocation
), m AS (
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
), r AS (
    SELECT s.AgentID, s.LaunchLocation, (s.LocConversionRate / nullif(m.MaxLocConv, 0)) * 60 + (CAST(s.ConfirmedCount AS DOUBLE) / nullif(m.MaxLocCount, 0)) * 40 AS RawScore
    FROM s JOIN m ON m.LaunchLocation = s.LaunchLocation
    WHERE s.AgentID IN (SELECT AgentID FROM space_travel_agents)
)
SELECT AgentID, LaunchLocation, RawScore, coalesce(floor(RawScore * 100 + 0.5 + 1e-9) / 100, 30.0) AS LaunchLocationScore
FROM r
