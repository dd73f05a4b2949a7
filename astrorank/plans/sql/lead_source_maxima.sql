-- Per non-null LeadSource: the largest figures any agent (roster or not) reached for it.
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
