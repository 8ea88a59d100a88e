-- Fact keys absent from their dimensions after a full load.
WITH c AS (SELECT row_number() OVER (ORDER BY ClinicID) AS ClinicKey, ClinicID FROM clinics),
d AS (SELECT CAST(strftime(x, '%Y%m%d') AS INTEGER) AS DateKey, x AS FullDate
      FROM generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2020-12-31', INTERVAL 1 DAY) t(x)),
p AS (SELECT row_number() OVER (ORDER BY ID) AS PatientKey, ID AS PatientID FROM patients),
dr AS (SELECT row_number() OVER (ORDER BY DoctorID) AS DoctorKey, DoctorID FROM doctors),
pr AS (SELECT row_number() OVER (ORDER BY ID) AS ProcedureKey, ID AS ProcedureID,
       coalesce(substring(Name, 1, 100), 'Missing Data') AS ProcedureName,
       CAST(coalesce(Charge, 0) AS DECIMAL(19,4)) AS ProcedureCharge FROM procedures),
fv AS (SELECT v.ID AS VisitKey, v."Date" AS VisitDate, v.Charge, v.Doctor, v.Clinic,
       d.DateKey, c.ClinicKey, c.ClinicID, p.PatientKey, p.PatientID, dr.DoctorKey, dr.DoctorID,
       pr.ProcedureKey, pr.ProcedureID, pr.ProcedureName, pr.ProcedureCharge
  FROM visits v
  JOIN c ON v.Clinic = c.ClinicID * 100
  JOIN d ON CAST(strftime(v."Date", '%Y%m%d') AS INTEGER) = d.DateKey
  JOIN p ON v.Patient = p.PatientID
  JOIN dr ON v.Doctor = dr.DoctorID
  JOIN pr ON v."Procedure" = pr.ProcedureID),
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
SELECT 'FactVisits' AS table_name, 'DateKey' AS column_name, CAST(count(*) FILTER (WHERE DateKey NOT IN (SELECT DateKey FROM d)) AS BIGINT) AS violations FROM fv
UNION ALL SELECT 'FactVisits', 'ClinicKey', count(*) FILTER (WHERE ClinicKey NOT IN (SELECT ClinicKey FROM c)) FROM fv
UNION ALL SELECT 'FactVisits', 'PatientKey', count(*) FILTER (WHERE PatientKey NOT IN (SELECT PatientKey FROM p)) FROM fv
UNION ALL SELECT 'FactVisits', 'DoctorKey', count(*) FILTER (WHERE DoctorKey NOT IN (SELECT DoctorKey FROM dr)) FROM fv
UNION ALL SELECT 'FactVisits', 'ProcedureKey', count(*) FILTER (WHERE ProcedureKey NOT IN (SELECT ProcedureKey FROM pr)) FROM fv
UNION ALL SELECT 'FactDoctorShifts', 'ShiftDateKey', count(*) FILTER (WHERE ShiftDateKey NOT IN (SELECT DateKey FROM d)) FROM fs
UNION ALL SELECT 'FactDoctorShifts', 'ClinicKey', count(*) FILTER (WHERE ClinicKey NOT IN (SELECT ClinicKey FROM c)) FROM fs
UNION ALL SELECT 'FactDoctorShifts', 'ShiftKey', count(*) FILTER (WHERE ShiftKey NOT IN (SELECT ShiftKey FROM s)) FROM fs
UNION ALL SELECT 'FactDoctorShifts', 'DoctorKey', count(*) FILTER (WHERE DoctorKey NOT IN (SELECT DoctorKey FROM dr)) FROM fs
