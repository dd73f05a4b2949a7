-- Each distinct lead with a verdict: valid when the method and the lead source are exact valid spellings.
WITH l AS (SELECT DISTINCT * FROM leads)
SELECT *, coalesce(CommunicationMethod IN ('Phone Call', 'Text'), false)
          AND coalesce(LeadSource IN ('Organic', 'Bought'), false) AS IsValid,
       CASE WHEN NOT coalesce(CommunicationMethod IN ('Phone Call', 'Text'), false) THEN 'CommunicationMethod'
            WHEN NOT coalesce(LeadSource IN ('Organic', 'Bought'), false) THEN 'LeadSource' END AS Problem
FROM l
