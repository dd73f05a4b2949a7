-- Each lead once: the distinct rows of the leads table.
SELECT DISTINCT * FROM leads
