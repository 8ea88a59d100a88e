-- Doctor dimension: full name without separator, NULL part gives the default.
SELECT CAST(row_number() OVER (ORDER BY DoctorID) AS BIGINT) AS DoctorKey, DoctorID,
       coalesce(substring(FirstName || LastName, 1, 100), 'Missing Data') AS DoctorFullName, coalesce(substring(EmailAddress, 1, 100), 'Missing Data') AS DoctorEmailAddress,
       coalesce(substring(City, 1, 100), 'Missing Data') AS DoctorCity, coalesce(substring(State, 1, 100), 'Missing Data') AS DoctorState, coalesce(substring(Zip, 1, 100), 'Missing Data') AS DoctorZip
FROM doctors
