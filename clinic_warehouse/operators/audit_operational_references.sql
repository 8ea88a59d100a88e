-- Orphan references between the operational tables.
SELECT 'visits' AS table_name, 'Clinic' AS column_name,
         CAST(count(*) FILTER (WHERE t.Clinic IS NULL) AS BIGINT) AS null_rows,
         CAST(count(*) FILTER (WHERE t.Clinic IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clinics q WHERE q.ClinicID * 100 = t.Clinic)) AS BIGINT) AS orphan_rows,
         CAST(count(DISTINCT t.Clinic) FILTER (WHERE t.Clinic IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clinics q WHERE q.ClinicID * 100 = t.Clinic)) AS BIGINT) AS orphan_values
  FROM visits t
UNION ALL
SELECT 'visits' AS table_name, 'Patient' AS column_name,
         CAST(count(*) FILTER (WHERE t.Patient IS NULL) AS BIGINT) AS null_rows,
         CAST(count(*) FILTER (WHERE t.Patient IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patients q WHERE q.ID = t.Patient)) AS BIGINT) AS orphan_rows,
         CAST(count(DISTINCT t.Patient) FILTER (WHERE t.Patient IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patients q WHERE q.ID = t.Patient)) AS BIGINT) AS orphan_values
  FROM visits t
UNION ALL
SELECT 'visits' AS table_name, 'Doctor' AS column_name,
         CAST(count(*) FILTER (WHERE t.Doctor IS NULL) AS BIGINT) AS null_rows,
         CAST(count(*) FILTER (WHERE t.Doctor IS NOT NULL AND NOT EXISTS (SELECT 1 FROM doctors q WHERE q.DoctorID = t.Doctor)) AS BIGINT) AS orphan_rows,
         CAST(count(DISTINCT t.Doctor) FILTER (WHERE t.Doctor IS NOT NULL AND NOT EXISTS (SELECT 1 FROM doctors q WHERE q.DoctorID = t.Doctor)) AS BIGINT) AS orphan_values
  FROM visits t
UNION ALL
SELECT 'visits' AS table_name, 'Procedure' AS column_name,
         CAST(count(*) FILTER (WHERE t."Procedure" IS NULL) AS BIGINT) AS null_rows,
         CAST(count(*) FILTER (WHERE t."Procedure" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM procedures q WHERE q.ID = t."Procedure")) AS BIGINT) AS orphan_rows,
         CAST(count(DISTINCT t."Procedure") FILTER (WHERE t."Procedure" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM procedures q WHERE q.ID = t."Procedure")) AS BIGINT) AS orphan_values
  FROM visits t
UNION ALL
SELECT 'doctor_shifts' AS table_name, 'ClinicID' AS column_name,
         CAST(count(*) FILTER (WHERE t.ClinicID IS NULL) AS BIGINT) AS null_rows,
         CAST(count(*) FILTER (WHERE t.ClinicID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clinics q WHERE q.ClinicID = t.ClinicID)) AS BIGINT) AS orphan_rows,
         CAST(count(DISTINCT t.ClinicID) FILTER (WHERE t.ClinicID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clinics q WHERE q.ClinicID = t.ClinicID)) AS BIGINT) AS orphan_values
  FROM doctor_shifts t
UNION ALL
SELECT 'doctor_shifts' AS table_name, 'ShiftID' AS column_name,
         CAST(count(*) FILTER (WHERE t.ShiftID IS NULL) AS BIGINT) AS null_rows,
         CAST(count(*) FILTER (WHERE t.ShiftID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shifts q WHERE q.ShiftID = t.ShiftID)) AS BIGINT) AS orphan_rows,
         CAST(count(DISTINCT t.ShiftID) FILTER (WHERE t.ShiftID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shifts q WHERE q.ShiftID = t.ShiftID)) AS BIGINT) AS orphan_values
  FROM doctor_shifts t
UNION ALL
SELECT 'doctor_shifts' AS table_name, 'DoctorID' AS column_name,
         CAST(count(*) FILTER (WHERE t.DoctorID IS NULL) AS BIGINT) AS null_rows,
         CAST(count(*) FILTER (WHERE t.DoctorID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM doctors q WHERE q.DoctorID = t.DoctorID)) AS BIGINT) AS orphan_rows,
         CAST(count(DISTINCT t.DoctorID) FILTER (WHERE t.DoctorID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM doctors q WHERE q.DoctorID = t.DoctorID)) AS BIGINT) AS orphan_values
  FROM doctor_shifts t
UNION ALL
SELECT 'patient_snapshots' AS table_name, 'ID' AS column_name,
         CAST(count(*) FILTER (WHERE t.ID IS NULL) AS BIGINT) AS null_rows,
         CAST(count(*) FILTER (WHERE t.ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patients q WHERE q.ID = t.ID)) AS BIGINT) AS orphan_rows,
         CAST(count(DISTINCT t.ID) FILTER (WHERE t.ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patients q WHERE q.ID = t.ID)) AS BIGINT) AS orphan_values
  FROM patient_snapshots t
