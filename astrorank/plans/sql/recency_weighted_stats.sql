-- The five statistics as of 2082-01-01, each row of history weighing half as much for every 90 days of age.
WITH history AS (
    SELECT a.AgentID, a.CommunicationMethod, a.LeadSource, b.Destination, b.LaunchLocation, b.AssignmentID IS NOT NULL AS booked,
           pow(0.5, (epoch_us(TIMESTAMPTZ '2082-01-01 00:00:00+00') - epoch_us(a.AssignedDateTime)) / 86400e6 / 90) AS w,
           CASE WHEN b.BookingStatus = 'Confirmed' THEN w ELSE 0 END AS won,
           CASE WHEN b.BookingStatus = 'Confirmed' AND b.TotalRevenue IS NOT NULL THEN w END AS paid,
           CAST(b.TotalRevenue AS DOUBLE) AS revenue
    FROM assignment_history a LEFT JOIN bookings b ON b.AssignmentID = a.AssignmentID
    WHERE a.AssignedDateTime < TIMESTAMPTZ '2082-01-01 00:00:00+00'
)
SELECT 'overall' AS StatsName, g.AgentID, CAST(NULL AS VARCHAR) AS DimensionValue,
       coalesce(sum(w), 0) AS WeightedAttempts, coalesce(sum(won), 0) AS WeightedConfirmed,
       coalesce(100 * sum(won) / sum(w), 0) AS ConversionRate, coalesce(sum(paid * revenue) / sum(paid), 0) AS AvgRevenue
FROM space_travel_agents g LEFT JOIN history h ON h.AgentID = g.AgentID GROUP BY g.AgentID
UNION ALL
SELECT 'destination', AgentID, Destination, sum(w), sum(won), 100 * sum(won) / sum(w), coalesce(sum(paid * revenue) / sum(paid), 0)
FROM history WHERE booked GROUP BY AgentID, Destination
UNION ALL
SELECT 'communication', AgentID, CommunicationMethod, sum(w), sum(won), 100 * sum(won) / sum(w), NULL
FROM history WHERE booked GROUP BY AgentID, CommunicationMethod
UNION ALL
SELECT 'lead_source', AgentID, LeadSource, sum(w), sum(won), 100 * sum(won) / sum(w), coalesce(sum(paid * revenue) / sum(paid), 0)
FROM history WHERE booked GROUP BY AgentID, LeadSource
UNION ALL
SELECT 'location', AgentID, LaunchLocation, sum(w), sum(won), 100 * sum(won) / sum(w), NULL
FROM history WHERE booked GROUP BY AgentID, LaunchLocation
