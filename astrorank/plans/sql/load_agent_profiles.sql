-- The space_travel_agents table under its declared types, every row unchanged.
SELECT * FROM space_travel_agents
