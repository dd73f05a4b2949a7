-- Roster agents with no assignment that has a booking row, with their assignment counts.
SELECT g.AgentID, CAST((SELECT count(*) FROM assignment_history a WHERE a.AgentID = g.AgentID) AS BIGINT) AS TotalAssignments
FROM space_travel_agents g
WHERE NOT EXISTS (
    SELECT 1 FROM assignment_history a JOIN bookings b ON b.AssignmentID = a.AssignmentID WHERE a.AgentID = g.AgentID
)
