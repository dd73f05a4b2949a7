-- History of AgentIDs that are null or not on the roster: assignments, booked rows, confirmed rows.
WITH foreign_assignments AS (
    SELECT AssignmentID, AgentID FROM assignment_history a
    WHERE a.AgentID IS NULL OR a.AgentID NOT IN (SELECT AgentID FROM space_travel_agents)
), per_assignment AS (
    SELECT f.AgentID, f.AssignmentID, count(b.AssignmentID) AS booked,
           count(CASE WHEN b.BookingStatus = 'Confirmed' THEN 1 END) AS confirmed
    FROM foreign_assignments f LEFT JOIN bookings b ON b.AssignmentID = f.AssignmentID
    GROUP BY f.AgentID, f.AssignmentID
)
SELECT AgentID, CAST(count(*) AS BIGINT) AS Assignments, CAST(sum(booked) AS BIGINT) AS BookedRows,
       CAST(sum(confirmed) AS BIGINT) AS ConfirmedRows
FROM per_assignment GROUP BY AgentID
