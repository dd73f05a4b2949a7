-- Per destination over assignments joined to their booking rows: rows, confirmed, exact confirmed revenue, mean.
SELECT b.Destination, CAST(count(*) AS BIGINT) AS Bookings,
       CAST(count(CASE WHEN b.BookingStatus = 'Confirmed' THEN 1 END) AS BIGINT) AS Confirmed,
       CAST(sum(CASE WHEN b.BookingStatus = 'Confirmed' THEN b.TotalRevenue END) AS DECIMAL(28, 2)) AS ConfirmedRevenue,
       CAST(sum(CASE WHEN b.BookingStatus = 'Confirmed' THEN b.TotalRevenue END) AS DOUBLE)
           / nullif(count(CASE WHEN b.BookingStatus = 'Confirmed' THEN b.TotalRevenue END), 0) AS AvgConfirmedRevenue
FROM assignment_history a JOIN bookings b ON b.AssignmentID = a.AssignmentID
GROUP BY b.Destination
