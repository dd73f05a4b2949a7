-- The four global maxima of the baseline score, over roster agents only.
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
)
SELECT CAST(max(AverageCustomerServiceRating) AS DOUBLE) AS MaxRating, CAST(max(YearsOfService) AS INTEGER) AS MaxYears,
       max(ConversionRate) AS MaxConvRate, max(AvgRevenuePerBooking) AS MaxAvgRevenue
FROM ov
