-- Clinic dimension: dense keys in ClinicID order, defaulted and cut text.
SELECT CAST(row_number() OVER (ORDER BY ClinicID) AS BIGINT) AS ClinicKey, ClinicID,
       coalesce(substring(ClinicName, 1, 100), 'Missing Data') AS ClinicName, coalesce(substring(City, 1, 100), 'Missing Data') AS ClinicCity,
       coalesce(substring(State, 1, 100), 'Missing Data') AS ClinicState, coalesce(substring(Zip, 1, 100), 'Missing Data') AS ClinicZip
FROM clinics
