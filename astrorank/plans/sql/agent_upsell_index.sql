-- Confirmed revenue per roster agent against the mean revenue of each booking's destination.
WITH sales AS (
    SELECT a.AgentID, b.TotalRevenue, avg(CAST(b.TotalRevenue AS DOUBLE)) OVER (PARTITION BY b.Destination) AS usual
    FROM assignment_history a JOIN bookings b ON b.AssignmentID = a.AssignmentID
    WHERE b.BookingStatus = 'Confirmed' AND b.TotalRevenue IS NOT NULL
)
SELECT s.AgentID, count(*) AS Bookings, CAST(sum(s.TotalRevenue) AS DECIMAL(28, 2)) AS ActualRevenue,
       sum(s.usual) AS ExpectedRevenue,
       CASE WHEN sum(s.usual) <> 0 THEN CAST(sum(s.TotalRevenue) AS DOUBLE) / sum(s.usual) END AS UpsellIndex
FROM sales s JOIN space_travel_agents g ON g.AgentID = s.AgentID GROUP BY s.AgentID
