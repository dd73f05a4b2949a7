-- Per table, key values that occur in more than one row, plus the null key, with row counts.
WITH keys AS (
    SELECT 'space_travel_agents' AS TableName, AgentID AS KeyValue FROM space_travel_agents
    UNION ALL SELECT 'assignment_history', AssignmentID FROM assignment_history
    UNION ALL SELECT 'bookings', AssignmentID FROM bookings
    UNION ALL SELECT 'leads', LeadID FROM leads
)
SELECT TableName, CAST(KeyValue AS BIGINT) AS KeyValue, CAST(count(*) AS BIGINT) AS Rows
FROM keys GROUP BY TableName, KeyValue
HAVING KeyValue IS NULL OR count(*) > 1
