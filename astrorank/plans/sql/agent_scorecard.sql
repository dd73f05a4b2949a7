-- Per roster agent: overall results, baseline score and rank by baseline score, rating, tenure, AgentID.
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
), bs AS (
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
)
SELECT ov.AgentID, ov.FirstName || ' ' || ov.LastName AS AgentName, ov.TotalAssignments, ov.ConfirmedBookings,
       ov.CancelledBookings, ov.ConversionRate, ov.AvgRevenuePerBooking, bs.BaselineQualityScore,
       CAST(row_number() OVER (ORDER BY bs.BaselineQualityScore DESC NULLS LAST,
            ov.AverageCustomerServiceRating DESC NULLS LAST, ov.YearsOfService DESC NULLS LAST, ov.AgentID) AS BIGINT)
           AS BaselineRank
FROM ov JOIN bs ON bs.AgentID = ov.AgentID
