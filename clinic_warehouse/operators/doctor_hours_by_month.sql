-- Shifts, clinics and hours per doctor and month over the shift fact.
WITH c AS (SELECT row_number() OVER (ORDER BY ClinicID) AS ClinicKey, ClinicID FROM clinics),
d AS (SELECT CAST(strftime(x, '%Y%m%d') AS INTEGER) AS DateKey, x AS FullDate
      FROM generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2020-12-31', INTERVAL 1 DAY) t(x)),
p AS (SELECT row_number() OVER (ORDER BY ID) AS PatientKey, ID AS PatientID FROM patients),
dr AS (SELECT row_number() OVER (ORDER BY DoctorID) AS DoctorKey, DoctorID FROM doctors),
pr AS (SELECT row_number() OVER (ORDER BY ID) AS ProcedureKey, ID AS ProcedureID,
       coalesce(substring(Name, 1, 100), 'Missing Data') AS ProcedureName,
       CAST(coalesce(Charge, 0) AS DECIMAL(19,4)) AS ProcedureCharge FROM procedures),
s AS (SELECT row_number() OVER (ORDER BY ShiftID) AS ShiftKey, ShiftID,
      CASE WHEN ShiftStart = 3600 THEN 46800 ELSE ShiftStart END AS ShiftStart,
      CASE WHEN ShiftEnd = 18000 THEN 61200 ELSE ShiftEnd END AS ShiftEnd FROM shifts),
fs AS (SELECT ds.DoctorsShiftID, d.DateKey AS ShiftDateKey, c.ClinicKey, c.ClinicID, s.ShiftKey,
       dr.DoctorKey, dr.DoctorID,
       CAST(abs(floor(s.ShiftEnd / 3600) - floor(s.ShiftStart / 3600)) AS INTEGER) AS HoursWorked
  FROM doctor_shifts ds
  JOIN c ON ds.ClinicID = c.ClinicID
  JOIN d ON ds.ShiftDate = d.FullDate
  JOIN s ON ds.ShiftID = s.ShiftID
  JOIN dr ON ds.DoctorID = dr.DoctorID)
SELECT DoctorID, CAST(ShiftDateKey // 100 AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS shifts,
       CAST(count(DISTINCT ClinicKey) AS BIGINT) AS clinics, CAST(sum(HoursWorked) AS BIGINT) AS hours
FROM fs GROUP BY DoctorID, ShiftDateKey // 100
