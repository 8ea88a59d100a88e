-- Hour boundaries crossed by each repaired shift, plain and wrapped past midnight.
WITH r AS (
  SELECT ShiftID,
         CASE WHEN ShiftStart = 3600 THEN 46800 ELSE ShiftStart END AS ShiftStart,
         CASE WHEN ShiftEnd = 18000 THEN 61200 ELSE ShiftEnd END AS ShiftEnd
  FROM shifts)
SELECT ShiftID, CAST(ShiftStart AS INTEGER) AS ShiftStart, CAST(ShiftEnd AS INTEGER) AS ShiftEnd,
       CAST(abs(floor(ShiftEnd / 3600) - floor(ShiftStart / 3600)) AS INTEGER) AS hours,
       CAST(((floor(ShiftEnd / 3600) - floor(ShiftStart / 3600)) % 24 + 24) % 24 AS INTEGER) AS overnight_hours
FROM r
