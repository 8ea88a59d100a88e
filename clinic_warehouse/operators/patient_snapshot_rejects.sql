-- Patient IDs with differing rows in one snapshot.
WITH r AS (SELECT SnapshotDate, ID, FName, LName, City, State, ZipCode, count(*) AS n
           FROM patient_snapshots GROUP BY ALL)
SELECT SnapshotDate, ID, CAST(sum(n) AS BIGINT) AS "rows", CAST(count(*) AS BIGINT) AS variants
FROM r GROUP BY SnapshotDate, ID HAVING count(*) > 1
