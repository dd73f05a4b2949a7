-- Roster agents with a missing rating, tenure or name part.
SELECT AgentID, AverageCustomerServiceRating IS NULL AS NullRating, YearsOfService IS NULL AS NullYears,
       (FirstName IS NULL OR LastName IS NULL) AS NullName
FROM space_travel_agents
WHERE AverageCustomerServiceRating IS NULL OR YearsOfService IS NULL OR FirstName IS NULL OR LastName IS NULL
