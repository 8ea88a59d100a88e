-- Repeated keys of each operational table (NULL counts as a value).
WITH k AS (
  SELECT 'clinics' AS table_name, 'ClinicID' AS key_columns, count(*) AS n FROM clinics GROUP BY ClinicID
  UNION ALL SELECT 'shifts', 'ShiftID', count(*) FROM shifts GROUP BY ShiftID
  UNION ALL SELECT 'procedures', 'ID', count(*) FROM procedures GROUP BY ID
  UNION ALL SELECT 'doctors', 'DoctorID', count(*) FROM doctors GROUP BY DoctorID
  UNION ALL SELECT 'patients', 'ID', count(*) FROM patients GROUP BY ID
  UNION ALL SELECT 'doctor_shifts', 'DoctorsShiftID', count(*) FROM doctor_shifts GROUP BY DoctorsShiftID
  UNION ALL SELECT 'visits', 'ID', count(*) FROM visits GROUP BY ID
  UNION ALL SELECT 'patient_snapshots', 'SnapshotDate,ID', count(*) FROM patient_snapshots GROUP BY SnapshotDate, ID)
SELECT table_name, key_columns, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_keys,
       CAST(sum(n) - count(*) AS BIGINT) AS extra_rows
FROM k GROUP BY table_name, key_columns
