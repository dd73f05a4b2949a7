-- Every distinct lead with its single best agent.
WITH dsc AS (
    WITH s AS (
        SELECT a.AgentID, b.Destination AS Destination,
               CAST(count(*) AS BIGINT) AS TotalAttempts,
               CAST(count(CASE WHEN b.BookingStatus = 'Confirmed' THEN 1 END) AS BIGINT) AS ConfirmedCount,
               ((20000 * count(CASE WHEN b.BookingStatus = 'Confirmed' THEN 1 END) + count(*)) // (2 * count(*))) / 100.0 AS DestConversionRate,
               coalesce(CAST(sum(CASE WHEN b.BookingStatus = 'Confirmed' THEN b.TotalRevenue END) AS DOUBLE)
                        / nullif(count(CASE WHEN b.BookingStatus = 'Confirmed' THEN b.TotalRevenue END), 0), 0.0) AS AvgDestRevenue
        FROM assignment_history a JOIN bookings b ON b.AssignmentID = a.AssignmentID
        GROUP BY a.AgentID, b.Destination
    ), m AS (
        WITH s AS (
            SELECT a.AgentID, b.Destination AS Destination,
                   CAST(count(*) AS BIGINT) AS TotalAttempts,
                   CAST(count(CASE WHEN b.BookingStatus = 'Confirmed' THEN 1 END) AS BIGINT) AS ConfirmedCount,
                   ((20000 * count(CASE WHEN b.BookingStatus = 'Confirmed' THEN 1 END) + count(*)) // (2 * count(*))) / 100.0 AS DestConversionRate,
                   coalesce(CAST(sum(CASE WHEN b.BookingStatus = 'Confirmed' THEN b.TotalRevenue END) AS DOUBLE)
                            / nullif(count(CASE WHEN b.BookingStatus = 'Confirmed' THEN b.TotalRevenue END), 0), 0.0) AS AvgDestRevenue
            FROM assignment_history a JOIN bookings b ON b.AssignmentID = a.AssignmentID
            GROUP BY a.AgentID, b.Destination
        )
        SELECT Destination, max(DestConversionRate) AS MaxDestConv, max(AvgDestRevenue) AS MaxDestRev, max(ConfirmedCount) AS MaxDestCount
        FROM s WHERE Destination IS NOT NULL GROUP BY Destination
    ), r AS (
        SELECT s.AgentID, s.Destination, (s.DestConversionRate / nullif(m.MaxDestConv, 0)) * 40 + (s.AvgDestRevenue / nullif(m.MaxDestRev, 0)) * 30 + (CAST(s.ConfirmedCount AS DOUBLE) / nullif(m.MaxDestCount, 0)) * 30 AS RawScore
        FROM s JOIN m ON m.Destination = s.Destination
        WHERE s.AgentID IN (SELECT AgentID FROM space_travel_agents)
    )
    SELECT AgentID, Destination, RawScore, coalesce(floor(RawScore * 100 + 0.5 + 1e-9) / 100, 30.0) AS DestinationScore
    FROM r
), csc AS (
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
), lsc AS (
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
), xsc AS (
    WITH s AS (
        SELECT a.AgentID, b.LaunchLocation AS LaunchLocation,
               CAST(count(*) AS BIGINT) AS TotalAttempts,
               CAST(count(CASE WHEN b.BookingStatus = 'Confirmed' THEN 1 END) AS BIGINT) AS ConfirmedCount,
               ((20000 * count(CASE WHEN b.BookingStatus = 'Confirmed' THEN 1 END) + count(*)) // (2 * count(*))) / 100.0 AS LocConversionRate
        FROM assignment_history a JOIN bookings b ON b.AssignmentID = a.AssignmentID
        GROUP BY a.AgentID, b.LaunchLocation
    ), m AS (
        WITH s AS (
            SELECT a.AgentID, b.LaunchLocation AS LaunchLocation,
                   CAST(count(*) AS BIGINT) AS TotalAttempts,
                   CAST(count(CASE WHEN b.BookingStatus = 'Confirmed' THEN 1 END) AS BIGINT) AS ConfirmedCount,
                   ((20000 * count(CASE WHEN b.BookingStatus = 'Confirmed' THEN 1 END) + count(*)) // (2 * count(*))) / 100.0 AS LocConversionRate
            FROM assignment_history a JOIN bookings b ON b.AssignmentID = a.AssignmentID
            GROUP BY a.AgentID, b.LaunchLocation
        )
        SELECT LaunchLocation, max(LocConversionRate) AS MaxLocConv, max(ConfirmedCount) AS MaxLocCount
        FROM s WHERE LaunchLocation IS NOT NULL GROUP BY LaunchLocation
    ), r AS (
        SELECT s.AgentID, s.LaunchLocation, (s.LocConversionRate / nullif(m.MaxLocConv, 0)) * 60 + (CAST(s.ConfirmedCount AS DOUBLE) / nullif(m.MaxLocCount, 0)) * 40 AS RawScore
        FROM s JOIN m ON m.LaunchLocation = s.LaunchLocation
        WHERE s.AgentID IN (SELECT AgentID FROM space_travel_agents)
    )
    SELECT AgentID, LaunchLocation, RawScore, coalesce(floor(RawScore * 100 + 0.5 + 1e-9) / 100, 30.0) AS LaunchLocationScore
    FROM r
), bsc AS (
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
    ), mx AS (
        SELECT max(AverageCustomerServiceRating) AS MaxRating, max(YearsOfService) AS MaxYears,
               max(ConversionRate) AS MaxConvRate, max(AvgRevenuePerBooking) AS MaxAvgRevenue
        FROM ov
    ), r AS (
        SELECT ov.AgentID,
               (ov.AverageCustomerServiceRating / nullif(mx.MaxRating, 0)) * 30
             + (ov.ConversionRate / greatest(coalesce(mx.MaxConvRate, 1), 1)) * 30
             + (ov.AvgRevenuePerBooking / greatest(coalesce(mx.MaxAvgRevenue, 1), 1)) * 25
             + (CAST(ov.YearsOfService AS DOUBLE) / nullif(mx.MaxYears, 0)) * 15 AS RawScore
        FROM ov CROSS JOIN mx
    )
    SELECT AgentID, RawScore, floor(RawScore * 100 + 0.5 + 1e-9) / 100 AS BaselineQualityScore FROM r
), requests AS (
    SELECT DISTINCT LeadID, CustomerName, CommunicationMethod, LeadSource, Destination, LaunchLocation FROM leads
), scored AS (
    SELECT r.*, g.AgentID, g.FirstName || ' ' || g.LastName AS AgentName,
           g.AverageCustomerServiceRating, g.YearsOfService,
           coalesce(d.RawScore, 30.0) AS d_raw, coalesce(c.RawScore, 30.0) AS c_raw,
           coalesce(l.RawScore, 30.0) AS l_raw, coalesce(x.RawScore, 30.0) AS x_raw,
           b.RawScore AS b_raw, b.BaselineQualityScore
    FROM requests r CROSS JOIN space_travel_agents g
    LEFT JOIN dsc d ON d.AgentID = g.AgentID AND d.Destination = r.Destination
    LEFT JOIN csc c ON c.AgentID = g.AgentID AND c.CommunicationMethod = r.CommunicationMethod
    LEFT JOIN lsc l ON l.AgentID = g.AgentID AND l.LeadSource = r.LeadSource
    LEFT JOIN xsc x ON x.AgentID = g.AgentID AND x.LaunchLocation = r.LaunchLocation
    LEFT JOIN bsc b ON b.AgentID = g.AgentID
), final AS (
    SELECT *,
           floor(d_raw * 100 + 0.5 + 1e-9) / 100 AS DestinationScore,
           floor(c_raw * 100 + 0.5 + 1e-9) / 100 AS CommunicationScore,
           floor(l_raw * 100 + 0.5 + 1e-9) / 100 AS LeadSourceScore,
           floor(x_raw * 100 + 0.5 + 1e-9) / 100 AS LaunchLocationScore,
           floor((0.25::DOUBLE * d_raw + 0.20::DOUBLE * c_raw + 0.15::DOUBLE * l_raw + 0.15::DOUBLE * x_raw
                  + 0.25::DOUBLE * b_raw) * 100 + 0.5 + 1e-9) / 100 AS FinalScore
    FROM scored
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY LeadID ORDER BY FinalScore DESC NULLS LAST,
                   AverageCustomerServiceRating DESC NULLS LAST, YearsOfService DESC NULLS LAST, AgentID) AS BIGINT) AS AgentRank
    FROM final
)
SELECT LeadID, CustomerName, AgentID, AgentName, FinalScore FROM ranked WHERE AgentRank = 1
