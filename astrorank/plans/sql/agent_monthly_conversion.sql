-- Per roster agent and UTC month: assignment rows (each booking row counts), confirmed, conversion rate.
WITH rows AS (
    SELECT a.AgentID, CAST(date_trunc('month', timezone('UTC', a.AssignedDateTime)) AS DATE) AS Month, b.BookingStatus
    FROM assignment_history a
    JOIN space_travel_agents g ON g.AgentID = a.AgentID
    LEFT JOIN bookings b ON b.AssignmentID = a.AssignmentID
    WHERE a.AssignedDateTime IS NOT NULL
)
SELECT AgentID, Month, CAST(count(*) AS BIGINT) AS Assignments,
       CAST(count(CASE WHEN BookingStatus = 'Confirmed' THEN 1 END) AS BIGINT) AS Confirmed,
       ((20000 * count(CASE WHEN BookingStatus = 'Confirmed' THEN 1 END) + count(*)) // (2 * count(*))) / 100.0 AS ConversionRate
FROM rows GROUP BY AgentID, Month
