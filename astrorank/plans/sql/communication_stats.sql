-- Per (AgentID, CommunicationMethod) over assignments joined to each of their booking rows:
-- attempts, confirmed count and conversion rate rounded half up from the exact fraction.
SELECT a.AgentID, a.CommunicationMethod AS CommunicationMethod,
       CAST(count(*) AS BIGINT) AS TotalAttempts,
       CAST(count(CASE WHEN b.BookingStatus = 'Confirmed' THEN 1 END) AS BIGINT) AS ConfirmedCount,
       ((20000 * count(CASE WHEN b.BookingStatus = 'Confirmed' THEN 1 END) + count(*)) // (2 * count(*))) / 100.0 AS CommConversionRate
FROM assignment_history a JOIN bookings b ON b.AssignmentID = a.AssignmentID
GROUP BY a.AgentID, a.CommunicationMethod
