-- Conversion within 30 days as of 2082-01-01, day by day: the share still undecided times the day's confirmations.
WITH decisions AS (
    SELECT AssignmentID, bool_or(BookedDateTime IS NULL) AS untimed,
           min(BookedDateTime) FILTER (WHERE BookedDateTime < TIMESTAMPTZ '2082-01-01 00:00:00+00') AS decided
    FROM bookings WHERE BookingStatus IN ('Confirmed', 'Cancelled') GROUP BY AssignmentID
), aged AS (
    SELECT a.AgentID, d.decided IS NOT NULL AS closed,
           d.decided IS NOT NULL AND EXISTS (
               SELECT 1 FROM bookings b WHERE b.AssignmentID = a.AssignmentID
                   AND b.BookingStatus = 'Confirmed' AND b.BookedDateTime = d.decided) AS confirmed,
           greatest(0, floor((epoch_us(coalesce(d.decided, TIMESTAMPTZ '2082-01-01 00:00:00+00'))
                              - epoch_us(a.AssignedDateTime)) / 86400000000)) AS age
    FROM assignment_history a
    JOIN space_travel_agents g ON g.AgentID = a.AgentID
    LEFT JOIN decisions d ON d.AssignmentID = a.AssignmentID
    WHERE a.AssignedDateTime < TIMESTAMPTZ '2082-01-01 00:00:00+00' AND NOT coalesce(d.untimed, false)
), daily AS (
    SELECT AgentID, day, count(*) FILTER (WHERE age >= day) AS observed,
           count(*) FILTER (WHERE age = day AND closed) AS closed,
           count(*) FILTER (WHERE age = day AND confirmed) AS confirmed,
           count(*) AS assignments, count(*) FILTER (WHERE NOT closed AND age < 30) AS open
    FROM aged, range(31) AS days(day) GROUP BY AgentID, day
), surviving AS (
    SELECT *, coalesce(product(CASE WHEN observed > 0 THEN 1 - closed / observed ELSE 0 END) OVER (
        PARTITION BY AgentID ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS undecided
    FROM daily
)
SELECT AgentID, max(assignments) AS Assignments, CAST(sum(confirmed) AS BIGINT) AS Confirmed, max(open) AS OpenAssignments,
       100 * sum(CASE WHEN observed > 0 THEN undecided * confirmed / observed ELSE 0 END) AS MaturedRate
FROM surviving GROUP BY AgentID
