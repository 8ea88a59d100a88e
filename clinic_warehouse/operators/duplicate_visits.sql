-- Visits equal in all six values, NULL equal to NULL.
SELECT "Date", Clinic, Patient, Doctor, "Procedure", Charge, CAST(count(*) AS BIGINT) AS copies,
       list(ID ORDER BY ID) AS ids
FROM visits
GROUP BY "Date", Clinic, Patient, Doctor, "Procedure", Charge
HAVING count(*) >= 2
