-- Visits dropped by the fact, by the first dimension they miss.
WITH c AS (SELECT row_number() OVER (ORDER BY ClinicID) AS ClinicKey, ClinicID FROM clinics),
d AS (SELECT CAST(strftime(x, '%Y%m%d') AS INTEGER) AS DateKey, x AS FullDate
      FROM generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2020-12-31', INTERVAL 1 DAY) t(x)),
p AS (SELECT row_number() OVER (ORDER BY ID) AS PatientKey, ID AS PatientID FROM patients),
dr AS (SELECT row_number() OVER (ORDER BY DoctorID) AS DoctorKey, DoctorID FROM doctors),
pr AS (SELECT row_number() OVER (ORDER BY ID) AS ProcedureKey, ID AS ProcedureID,
       coalesce(substring(Name, 1, 100), 'Missing Data') AS ProcedureName,
       CAST(coalesce(Charge, 0) AS DECIMAL(19,4)) AS ProcedureCharge FROM procedures),
m AS (
  SELECT CASE WHEN c.ClinicKey IS NULL THEN 'clinic'
              WHEN d.DateKey IS NULL THEN 'date'
              WHEN p.PatientKey IS NULL THEN 'patient'
              WHEN dr.DoctorKey IS NULL THEN 'doctor'
              WHEN pr.ProcedureKey IS NULL THEN 'procedure' END AS reason
  FROM visits v
  LEFT JOIN c ON v.Clinic = c.ClinicID * 100
  LEFT JOIN d ON CAST(strftime(v."Date", '%Y%m%d') AS INTEGER) = d.DateKey
  LEFT JOIN p ON v.Patient = p.PatientID
  LEFT JOIN dr ON v.Doctor = dr.DoctorID
  LEFT JOIN pr ON v."Procedure" = pr.ProcedureID),
r(reason) AS (VALUES ('clinic'), ('date'), ('patient'), ('doctor'), ('procedure'))
SELECT r.reason, CAST(count(m.reason) AS BIGINT) AS dropped_rows
FROM r LEFT JOIN m ON r.reason = m.reason
GROUP BY r.reason
