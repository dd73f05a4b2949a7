-- Per non-null CommunicationMethod: the largest figures any agent (roster or not) reached for it.
WITH s AS (
    SELECT a.AgentID, a.CommunicationMethod AS CommunicationMethod,
           CAST(count(*) AS BIGINT) AS TotalAttempts,
           CAST(count(CASE WHEN b.BookingStatus = 'Confirmed' THEN 1 END) AS BIGINT) AS ConfirmedCount,
           ((20000 * count(CASE WHEN b.BookingStatus = 'Confirmed' THEN 1 END) + count(*)) // (2 * count(*))) / 100.0 AS CommConversionRate
    FROM assignment_history a JOIN bookings b ON b.AssignmentID = a.AssignmentID
    GROUP BY a.AgentID, a.CommunicationMethod
)
SELECT CommunicationMethod, max(CommConversionRate) AS MaxCommConv, max(ConfirmedCount) AS MaxCommCount
FROM s WHERE CommunicationMethod IS NOT NULL GROUP BY CommunicationMethod
