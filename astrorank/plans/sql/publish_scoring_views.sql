-- The five statistics tables stacked: overall, destination, communication, lead source and location.
WITH ov AS (
    WITH outcomes AS (
        SELECT a.AgentID, a.AssignmentID, b.BookingStatus, b.TotalRevenue
        FROM assignment_history a
        JOIN space_travel_agents g ON g.AgentID = a.AgentID
        LEFT JOIN bookings b ON b.AssignmentID = a.AssignmentID
    ), per_agent AS (
        SELECT AgentID,
               count(AssignmentID) AS n,
               count(CASE WHEN BookingStatus = 'Confirmed' THEN 1 END) AS confirmed,
               count(CASE WHEN BookingStatus = 'Cancelled' THEN 1 END) AS cancelled,
               CAST(sum(CASE WHEN BookingStatus = 'Confirmed' THEN TotalRevenue END) AS DOUBLE) AS rev_sum,
               count(CASE WHEN BookingStatus = 'Confirmed' THEN TotalRevenue END) AS rev_n
        FROM outcomes GROUP BY AgentID
    )
    SELECT g.AgentID, g.FirstName, g.LastName, g.AverageCustomerServiceRating, g.YearsOfService,
           CAST(coalesce(p.n, 0) AS BIGINT) AS TotalAssignments,
           CAST(coalesce(p.confirmed, 0) AS BIGINT) AS ConfirmedBookings,
           CAST(coalesce(p.cancelled, 0) AS BIGINT) AS CancelledBookings,
           CASE WHEN coalesce(p.n, 0) = 0 THEN 0.0
                ELSE ((20000 * p.confirmed + p.n) // (2 * p.n)) / 100.0 END AS ConversionRate,
           CASE WHEN coalesce(p.rev_n, 0) = 0 THEN 0.0 ELSE p.rev_sum / p.rev_n END AS AvgRevenuePerBooking
    FROM space_travel_agents g LEFT JOIN per_agent p ON p.AgentID = g.AgentID
),
destination AS (
    SELECT a.AgentID, b.Destination AS Destination,
           CAST(count(*) AS BIGINT) AS TotalAttempts,
           CAST(count(CASE WHEN b.BookingStatus = 'Confirmed' THEN 1 END) AS BIGINT) AS ConfirmedCount,
           ((20000 * count(CASE WHEN b.BookingStatus = 'Confirmed' THEN 1 END) + count(*)) // (2 * count(*))) / 100.0 AS DestConversionRate,
           coalesce(CAST(sum(CASE WHEN b.BookingStatus = 'Confirmed' THEN b.TotalRevenue END) AS DOUBLE)
                    / nullif(count(CASE WHEN b.BookingStatus = 'Confirmed' THEN b.TotalRevenue END), 0), 0.0) AS AvgDestRevenue
    FROM assignment_history a JOIN bookings b ON b.AssignmentID = a.AssignmentID
    GROUP BY a.AgentID, b.Destination
),
communication AS (
    SELECT a.AgentID, a.CommunicationMethod AS CommunicationMethod,
           CAST(count(*) AS BIGINT) AS TotalAttempts,
           CAST(count(CASE WHEN b.BookingStatus = 'Confirmed' THEN 1 END) AS BIGINT) AS ConfirmedCount,
           ((20000 * count(CASE WHEN b.BookingStatus = 'Confirmed' THEN 1 END) + count(*)) // (2 * count(*))) / 100.0 AS CommConversionRate
    FROM assignment_history a JOIN bookings b ON b.AssignmentID = a.AssignmentID
    GROUP BY a.AgentID, a.CommunicationMethod
),
lead_source AS (
    SELECT a.AgentID, a.LeadSource AS LeadSource,
           CAST(count(*) AS BIGINT) AS TotalAttempts,
           CAST(count(CASE WHEN b.BookingStatus = 'Confirmed' THEN 1 END) AS BIGINT) AS ConfirmedCount,
           ((20000 * count(CASE WHEN b.BookingStatus = 'Confirmed' THEN 1 END) + count(*)) // (2 * count(*))) / 100.0 AS LeadConversionRate,
           coalesce(CAST(sum(CASE WHEN b.BookingStatus = 'Confirmed' THEN b.TotalRevenue END) AS DOUBLE)
                    / nullif(count(CASE WHEN b.BookingStatus = 'Confirmed' THEN b.TotalRevenue END), 0), 0.0) AS AvgLeadRevenue
    FROM assignment_history a JOIN bookings b ON b.AssignmentID = a.AssignmentID
    GROUP BY a.AgentID, a.LeadSource
),
location AS (
    SELECT a.AgentID, b.LaunchLocation AS LaunchLocation,
           CAST(count(*) AS BIGINT) AS TotalAttempts,
           CAST(count(CASE WHEN b.BookingStatus = 'Confirmed' THEN 1 END) AS BIGINT) AS ConfirmedCount,
           ((20000 * count(CASE WHEN b.BookingStatus = 'Confirmed' THEN 1 END) + count(*)) // (2 * count(*))) / 100.0 AS LocConversionRate
    FROM assignment_history a JOIN bookings b ON b.AssignmentID = a.AssignmentID
    GROUP BY a.AgentID, b.LaunchLocation
)
SELECT 'overall' AS StatsName, AgentID, CAST(NULL AS VARCHAR) AS DimensionValue, TotalAssignments AS TotalAttempts,
       ConfirmedBookings AS ConfirmedCount, ConversionRate, AvgRevenuePerBooking AS AvgRevenue FROM ov
UNION ALL
SELECT 'destination', AgentID, Destination, TotalAttempts, ConfirmedCount, DestConversionRate, AvgDestRevenue FROM destination
UNION ALL
SELECT 'communication', AgentID, CommunicationMethod, TotalAttempts, ConfirmedCount, CommConversionRate, CAST(NULL AS DOUBLE) FROM communication
UNION ALL
SELECT 'lead_source', AgentID, LeadSource, TotalAttempts, ConfirmedCount, LeadConversionRate, AvgLeadRevenue FROM lead_source
UNION ALL
SELECT 'location', AgentID, LaunchLocation, TotalAttempts, ConfirmedCount, LocConversionRate, CAST(NULL AS DOUBLE) FROM location
