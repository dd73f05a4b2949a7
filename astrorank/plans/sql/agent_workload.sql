-- Assignments per AgentID (null included), share of all assignments, roster membership.
SELECT AgentID, CAST(count(*) AS BIGINT) AS Assignments,
       count(*) / (SELECT count(*) FROM assignment_history)::DOUBLE AS Share,
       coalesce(AgentID IN (SELECT AgentID FROM space_travel_agents), false) AS InRoster
FROM assignment_history GROUP BY AgentID
