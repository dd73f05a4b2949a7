-- Booking rows whose AssignmentID is not in the assignment history, repeats kept.
SELECT b.* FROM bookings b
WHERE NOT EXISTS (SELECT 1 FROM assignment_history a WHERE a.AssignmentID = b.AssignmentID)
