-- Visits entered again with another charge (NULL counts as a charge value).
SELECT "Date", Clinic, Patient, Doctor, "Procedure", CAST(count(*) AS BIGINT) AS "rows",
       list(DISTINCT Charge ORDER BY Charge) FILTER (WHERE Charge IS NOT NULL) AS charges,
       list(ID ORDER BY ID) AS ids
FROM visits
GROUP BY "Date", Clinic, Patient, Doctor, "Procedure"
HAVING count(DISTINCT Charge) + max(CASE WHEN Charge IS NULL THEN 1 ELSE 0 END) >= 2
