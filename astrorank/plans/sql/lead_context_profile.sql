-- Distinct contexts of distinct leads with lead counts and whether their places occur in booked history.
WITH booked AS (
    SELECT b.Destination, b.LaunchLocation FROM bookings b
    WHERE EXISTS (SELECT 1 FROM assignment_history a WHERE a.AssignmentID = b.AssignmentID)
), distinct_leads AS (SELECT DISTINCT * FROM leads)
SELECT CommunicationMethod, LeadSource, Destination, LaunchLocation, CAST(count(*) AS BIGINT) AS Leads,
       coalesce(Destination IN (SELECT Destination FROM booked WHERE Destination IS NOT NULL), false) AS KnownDestination,
       coalesce(LaunchLocation IN (SELECT LaunchLocation FROM booked WHERE LaunchLocation IS NOT NULL), false) AS KnownLocation
FROM distinct_leads GROUP BY CommunicationMethod, LeadSource, Destination, LaunchLocation
