-- Per roster agent and non-null CommunicationMethod with history: the unrounded sub-score scaled by the
-- value's maxima (null when a maximum is 0) and the displayed score, rounded half up or 30.
WITH s AS (
    SELECT a.AgentID, a.CommunicationMethod AS CommunicationMethod,
           CAST(count(*) AS BIGINT) AS TotalAttempts,
           CAST(count(CASE WHEN b.BookingStatus = 'Confirmed' THEN 1 END) AS BIGINT) AS ConfirmedCount,
           ((20000 * count(CASE WHEN b.BookingStatus = 'Confirmed' THEN 1 END) + count(*)) // (2 * count(*))) / 100.0 AS CommConversionRate
    FROM assignment_history a JOIN bookings b ON b.AssignmentID = a.AssignmentID
    GROUP BY a.AgentID, a.CommunicationMethod
), m AS (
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
), r AS (
    SELECT s.AgentID, s.CommunicationMethod, (s.CommConversionRate / nullif(m.MaxCommConv, 0)) * 60 + (CAST(s.ConfirmedCount AS DOUBLE) / nullif(m.MaxCommCount, 0)) * 40 AS RawScore
    FROM s JOIN m ON m.CommunicationMethod = s.CommunicationMethod
    WHERE s.AgentID IN (SELECT AgentID FROM space_travel_agents)
)
SELECT AgentID, CommunicationMethod, RawScore, coalesce(floor(RawScore * 100 + 0.5 + 1e-9) / 100, 30.0) AS CommunicationScore
FROM r
