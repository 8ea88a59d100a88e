-- Per clinic and day over the visit fact.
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
  JOIN pr ON v."Procedure" = pr.ProcedureID)
SELECT ClinicID, DateKey, CAST(count(*) AS BIGINT) AS visits, CAST(count(DISTINCT PatientKey) AS BIGINT) AS patients,
       CAST(count(DISTINCT DoctorKey) AS BIGINT) AS doctors
FROM fv GROUP BY ClinicID, DateKey
