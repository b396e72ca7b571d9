-- Every non-NULL supervisor id in the history.
SELECT DISTINCT suprvsr FROM org_history WHERE suprvsr IS NOT NULL
