-- Full-refresh patient dimension as of 2020-01-02.
SELECT CAST(row_number() OVER (ORDER BY ID) AS BIGINT) AS PatientKey, ID AS PatientID,
       coalesce(substring(FName || LName, 1, 100), 'Missing Data') AS PatientFullName, coalesce(substring(City, 1, 100), 'Missing Data') AS PatientCity,
       coalesce(substring(State, 1, 100), 'Missing Data') AS PatientState, CAST(coalesce(ZipCode, 0) AS INTEGER) AS PatientZipCode,
       DATE '2020-01-02' AS StartDate, CAST(NULL AS DATE) AS EndDate, 1 AS IsCurrent
FROM patients
