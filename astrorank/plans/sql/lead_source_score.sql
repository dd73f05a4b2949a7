-- Per roster agent and non-null LeadSource with history: the unrounded sub-score scaled by the
-- value's maxima (null when a maximum is 0) and the displayed score, rounded half up or 30.
WITH s AS (
    SELECT a.AgentID, a.LeadSource AS LeadSource,
           CAST(count(*) AS BIGINT) AS TotalAttempts,
           CAST(count(CASE WHEN b.BookingStatus = 'Confirmed' THEN 1 END) AS BIGINT) AS ConfirmedCount,
           ((20000 * count(CASE WHEN b.BookingStatus = 'Confirmed' THEN 1 END) + count(*)) // (2 * count(*))) / 100.0 AS LeadConversionRate,
           coalesce(CAST(sum(CASE WHEN b.BookingStatus = 'Confirmed' THEN b.TotalRevenue END) AS DOUBLE)
                    / nullif(count(CASE WHEN b.BookingStatus = 'Confirmed' THEN b.TotalRevenue END), 0), 0.0) AS AvgLeadRevenue
    FROM assignment_history a JOIN bookings b ON b.AssignmentID = a.AssignmentID
    GROUP BY a.AgentID, a.LeadSource
), m AS (
    WITH s AS (
        SELECT a.AgentID, a.LeadSource AS LeadSource,
               CAST(count(*) AS BIGINT) AS TotalAttempts,
               CAST(count(CASE WHEN b.BookingStatus = 'Confirmed' THEN 1 END) AS BIGINT) AS ConfirmedCount,
               ((20000 * count(CASE WHEN b.BookingStatus = 'Confirmed' THEN 1 END) + count(*)) // (2 * count(*))) / 100.0 AS LeadConversionRate,
               coalesce(CAST(sum(CASE WHEN b.BookingStatus = 'Confirmed' THEN b.TotalRevenue END) AS DOUBLE)
                        / nullif(count(CASE WHEN b.BookingStatus = 'Confirmed' THEN b.TotalRevenue END), 0), 0.0) AS AvgLeadRevenue
        FROM assignment_history a JOIN bookings b ON b.AssignmentID = a.AssignmentID
        GROUP BY a.AgentID, a.LeadSource
    )
    SELECT LeadSource, max(LeadConversionRate) AS MaxLeadConv, max(AvgLeadRevenue) AS MaxLeadRev
    FROM s WHERE LeadSource IS NOT NULL GROUP BY LeadSource
), r AS (
    SELECT s.AgentID, s.LeadSource, (s.LeadConversionRate / nullif(m.MaxLeadConv, 0)) * 50 + (s.AvgLeadRevenue / nullif(m.MaxLeadRev, 0)) * 50 AS RawScore
    FROM s JOIN m ON m.LeadSource = s.LeadSource
    WHERE s.AgentID IN (SELECT AgentID FROM space_travel_agents)
)
SELECT AgentID, LeadSource, RawScore, coalesce(floor(RawScore * 100 + 0.5 + 1e-9) / 100, 30.0) AS LeadSourceScore
FROM r
