-- Every roster agent with its assignments and their booking rows; idle agents and unbooked assignments kept.
SELECT g.AgentID, a.AssignmentID, a.CommunicationMethod, a.LeadSource, b.BookingStatus, b.Destination,
       b.LaunchLocation, b.TotalRevenue
FROM space_travel_agents g
LEFT JOIN assignment_history a ON a.AgentID = g.AgentID
LEFT JOIN bookings b ON b.AssignmentID = a.AssignmentID
