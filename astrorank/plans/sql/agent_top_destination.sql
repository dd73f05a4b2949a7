-- Per roster agent with destination history: the destination with the highest effective score
-- (unrounded, 30 where null), ties to the smallest destination.
WITH d AS (
    WITH s AS (
        SELECT a.AgentID, b.Destination AS Destination,
               CAST(count(*) AS BIGINT) AS TotalAttempts,
               CAST(count(CASE WHEN b.BookingStatus = 'Confirmed' THEN 1 END) AS BIGINT) AS ConfirmedCount,
               ((20000 * count(CASE WHEN b.BookingStatus = 'Confirmed' THEN 1 END) + count(*)) // (2 * count(*))) / 100.0 AS DestConversionRate,
               coalesce(CAST(sum(CASE WHEN b.BookingStatus = 'Confirmed' THEN b.TotalRevenue END) AS DOUBLE)
                        / nullif(count(CASE WHEN b.BookingStatus = 'Confirmed' THEN b.TotalRevenue END), 0), 0.0) AS AvgDestRevenue
        FROM assignment_history a JOIN bookings b ON b.AssignmentID = a.AssignmentID
        GROUP BY a.AgentID, b.Destination
    ), m AS (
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
    ), r AS (
        SELECT s.AgentID, s.Destination, (s.DestConversionRate / nullif(m.MaxDestConv, 0)) * 40 + (s.AvgDestRevenue / nullif(m.MaxDestRev, 0)) * 30 + (CAST(s.ConfirmedCount AS DOUBLE) / nullif(m.MaxDestCount, 0)) * 30 AS RawScore
        FROM s JOIN m ON m.Destination = s.Destination
        WHERE s.AgentID IN (SELECT AgentID FROM space_travel_agents)
    )
    SELECT AgentID, Destination, RawScore, coalesce(floor(RawScore * 100 + 0.5 + 1e-9) / 100, 30.0) AS DestinationScore
    FROM r
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY AgentID ORDER BY coalesce(RawScore, 30.0) DESC, Destination) AS n FROM d
)
SELECT AgentID, Destination, DestinationScore FROM ranked WHERE n = 1
