-- Dimension values wider than their declared widths, the default exempt.
SELECT 'DimClinics' AS table_name, CAST(ClinicKey AS BIGINT) AS row_key, 'ClinicName' AS column_name, v AS value, CAST(length(v) AS INTEGER) AS length
  FROM (SELECT ClinicKey, coalesce(substring(ClinicName, 1, 100), 'Missing Data') AS v FROM (SELECT row_number() OVER (ORDER BY ClinicID) AS ClinicKey, * FROM clinics)) x WHERE length(v) > 100 AND v <> 'Missing Data'
UNION ALL
SELECT 'DimClinics' AS table_name, CAST(ClinicKey AS BIGINT) AS row_key, 'ClinicCity' AS column_name, v AS value, CAST(length(v) AS INTEGER) AS length
  FROM (SELECT ClinicKey, coalesce(substring(City, 1, 100), 'Missing Data') AS v FROM (SELECT row_number() OVER (ORDER BY ClinicID) AS ClinicKey, * FROM clinics)) x WHERE length(v) > 100 AND v <> 'Missing Data'
UNION ALL
SELECT 'DimClinics' AS table_name, CAST(ClinicKey AS BIGINT) AS row_key, 'ClinicState' AS column_name, v AS value, CAST(length(v) AS INTEGER) AS length
  FROM (SELECT ClinicKey, coalesce(substring(State, 1, 100), 'Missing Data') AS v FROM (SELECT row_number() OVER (ORDER BY ClinicID) AS ClinicKey, * FROM clinics)) x WHERE length(v) > 100 AND v <> 'Missing Data'
UNION ALL
SELECT 'DimClinics' AS table_name, CAST(ClinicKey AS BIGINT) AS row_key, 'ClinicZip' AS column_name, v AS value, CAST(length(v) AS INTEGER) AS length
  FROM (SELECT ClinicKey, coalesce(substring(Zip, 1, 100), 'Missing Data') AS v FROM (SELECT row_number() OVER (ORDER BY ClinicID) AS ClinicKey, * FROM clinics)) x WHERE length(v) > 5 AND v <> 'Missing Data'
UNION ALL
SELECT 'DimDoctors' AS table_name, CAST(DoctorKey AS BIGINT) AS row_key, 'DoctorFullName' AS column_name, v AS value, CAST(length(v) AS INTEGER) AS length
  FROM (SELECT DoctorKey, coalesce(substring(FirstName || LastName, 1, 100), 'Missing Data') AS v FROM (SELECT row_number() OVER (ORDER BY DoctorID) AS DoctorKey, * FROM doctors)) x WHERE length(v) > 200 AND v <> 'Missing Data'
UNION ALL
SELECT 'DimDoctors' AS table_name, CAST(DoctorKey AS BIGINT) AS row_key, 'DoctorEmailAddress' AS column_name, v AS value, CAST(length(v) AS INTEGER) AS length
  FROM (SELECT DoctorKey, coalesce(substring(EmailAddress, 1, 100), 'Missing Data') AS v FROM (SELECT row_number() OVER (ORDER BY DoctorID) AS DoctorKey, * FROM doctors)) x WHERE length(v) > 100 AND v <> 'Missing Data'
UNION ALL
SELECT 'DimDoctors' AS table_name, CAST(DoctorKey AS BIGINT) AS row_key, 'DoctorCity' AS column_name, v AS value, CAST(length(v) AS INTEGER) AS length
  FROM (SELECT DoctorKey, coalesce(substring(City, 1, 100), 'Missing Data') AS v FROM (SELECT row_number() OVER (ORDER BY DoctorID) AS DoctorKey, * FROM doctors)) x WHERE length(v) > 100 AND v <> 'Missing Data'
UNION ALL
SELECT 'DimDoctors' AS table_name, CAST(DoctorKey AS BIGINT) AS row_key, 'DoctorState' AS column_name, v AS value, CAST(length(v) AS INTEGER) AS length
  FROM (SELECT DoctorKey, coalesce(substring(State, 1, 100), 'Missing Data') AS v FROM (SELECT row_number() OVER (ORDER BY DoctorID) AS DoctorKey, * FROM doctors)) x WHERE length(v) > 100 AND v <> 'Missing Data'
UNION ALL
SELECT 'DimDoctors' AS table_name, CAST(DoctorKey AS BIGINT) AS row_key, 'DoctorZip' AS column_name, v AS value, CAST(length(v) AS INTEGER) AS length
  FROM (SELECT DoctorKey, coalesce(substring(Zip, 1, 100), 'Missing Data') AS v FROM (SELECT row_number() OVER (ORDER BY DoctorID) AS DoctorKey, * FROM doctors)) x WHERE length(v) > 5 AND v <> 'Missing Data'
UNION ALL
SELECT 'DimProcedures' AS table_name, CAST(ProcedureKey AS BIGINT) AS row_key, 'ProcedureName' AS column_name, v AS value, CAST(length(v) AS INTEGER) AS length
  FROM (SELECT ProcedureKey, coalesce(substring(Name, 1, 100), 'Missing Data') AS v FROM (SELECT row_number() OVER (ORDER BY ID) AS ProcedureKey, * FROM procedures)) x WHERE length(v) > 100 AND v <> 'Missing Data'
UNION ALL
SELECT 'DimProcedures' AS table_name, CAST(ProcedureKey AS BIGINT) AS row_key, 'ProcedureDesc' AS column_name, v AS value, CAST(length(v) AS INTEGER) AS length
  FROM (SELECT ProcedureKey, coalesce(substring("Desc", 1, 100), 'Missing Data') AS v FROM (SELECT row_number() OVER (ORDER BY ID) AS ProcedureKey, * FROM procedures)) x WHERE length(v) > 1000 AND v <> 'Missing Data'
UNION ALL
SELECT 'DimPatients' AS table_name, CAST(PatientKey AS BIGINT) AS row_key, 'PatientFullName' AS column_name, v AS value, CAST(length(v) AS INTEGER) AS length
  FROM (SELECT PatientKey, coalesce(substring(FName || LName, 1, 100), 'Missing Data') AS v FROM (SELECT row_number() OVER (ORDER BY ID) AS PatientKey, * FROM patients)) x WHERE length(v) > 100 AND v <> 'Missing Data'
UNION ALL
SELECT 'DimPatients' AS table_name, CAST(PatientKey AS BIGINT) AS row_key, 'PatientCity' AS column_name, v AS value, CAST(length(v) AS INTEGER) AS length
  FROM (SELECT PatientKey, coalesce(substring(City, 1, 100), 'Missing Data') AS v FROM (SELECT row_number() OVER (ORDER BY ID) AS PatientKey, * FROM patients)) x WHERE length(v) > 100 AND v <> 'Missing Data'
UNION ALL
SELECT 'DimPatients' AS table_name, CAST(PatientKey AS BIGINT) AS row_key, 'PatientState' AS column_name, v AS value, CAST(length(v) AS INTEGER) AS length
  FROM (SELECT PatientKey, coalesce(substring(State, 1, 100), 'Missing Data') AS v FROM (SELECT row_number() OVER (ORDER BY ID) AS PatientKey, * FROM patients)) x WHERE length(v) > 100 AND v <> 'Missing Data'
