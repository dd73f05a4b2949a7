-- Per AgentID (null included): assignments, and those without any booking row, when there are some.
SELECT a.AgentID, CAST(count(*) AS BIGINT) AS Assignments,
       CAST(count(CASE WHEN NOT EXISTS (SELECT 1 FROM bookings b WHERE b.AssignmentID = a.AssignmentID) THEN 1 END) AS BIGINT)
           AS UnbookedAssignments
FROM assignment_history a GROUP BY a.AgentID
HAVING count(CASE WHEN NOT EXISTS (SELECT 1 FROM bookings b WHERE b.AssignmentID = a.AssignmentID) THEN 1 END) > 0
