-- Each assignment paired with each of its booking rows, with exact confirmed and cancelled flags.
SELECT a.AssignmentID, a.AgentID, a.CommunicationMethod, a.LeadSource, b.BookingStatus, b.Destination,
       b.LaunchLocation, b.TotalRevenue,
       coalesce(b.BookingStatus = 'Confirmed', false) AS IsConfirmed,
       coalesce(b.BookingStatus = 'Cancelled', false) AS IsCancelled
FROM assignment_history a JOIN bookings b ON b.AssignmentID = a.AssignmentID
