-- Bookings that overlap another one of the same doctor at another clinic.
WITH s AS (SELECT ShiftID,
      CASE WHEN ShiftStart = 3600 THEN 46800 ELSE ShiftStart END AS a,
      CASE WHEN ShiftEnd = 18000 THEN 61200 ELSE ShiftEnd END AS z FROM shifts),
b AS (SELECT DoctorsShiftID, DoctorID, ClinicID,
      CAST(CAST(ShiftDate AS DATE) AS TIMESTAMP) + to_seconds(a) AS starts_at,
      CAST(CAST(ShiftDate AS DATE) AS TIMESTAMP) + to_seconds(z + CASE WHEN z <= a THEN 86400 ELSE 0 END) AS ends_at
  FROM doctor_shifts JOIN s USING (ShiftID)
  WHERE DoctorID IS NOT NULL AND ClinicID IS NOT NULL AND ShiftDate IS NOT NULL
    AND a BETWEEN 0 AND 86399 AND z BETWEEN 0 AND 86399)
SELECT b.DoctorsShiftID, b.DoctorID, b.ClinicID, b.starts_at, b.ends_at, count(*) AS conflicts
FROM b JOIN b o ON b.DoctorID = o.DoctorID AND b.ClinicID <> o.ClinicID
  AND b.starts_at < o.ends_at AND o.starts_at < b.ends_at
GROUP BY ALL
