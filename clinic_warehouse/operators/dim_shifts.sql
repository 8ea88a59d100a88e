-- Shift dimension: a start of 01:00 is 13:00, an end of 05:00 is 17:00.
SELECT CAST(row_number() OVER (ORDER BY ShiftID) AS BIGINT) AS ShiftKey, ShiftID,
       CAST(CASE WHEN ShiftStart = 3600 THEN 46800 ELSE ShiftStart END AS INTEGER) AS ShiftStart,
       CAST(CASE WHEN ShiftEnd = 18000 THEN 61200 ELSE ShiftEnd END AS INTEGER) AS ShiftEnd
FROM shifts
