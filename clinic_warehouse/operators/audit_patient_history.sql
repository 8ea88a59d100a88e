-- Checks of the kept history: flag domain, one current version, no overlaps.
WITH raw AS (SELECT DISTINCT SnapshotDate, ID, FName, LName, City, State, ZipCode FROM patient_snapshots),
per AS (SELECT SnapshotDate, ID, count(*) AS variants FROM raw GROUP BY SnapshotDate, ID),
days AS (SELECT SnapshotDate AS d, row_number() OVER (ORDER BY SnapshotDate) AS idx
         FROM (SELECT DISTINCT SnapshotDate FROM patient_snapshots)),
last_day AS (SELECT max(idx) AS m FROM days),
ev AS (
  SELECT p.ID, p.SnapshotDate AS d, dy.idx, p.variants > 1 AS skip,
         CASE WHEN p.variants = 1 THEN coalesce(substring(r.FName || r.LName, 1, 100), 'Missing Data') END AS n,
         CASE WHEN p.variants = 1 THEN coalesce(substring(r.City, 1, 100), 'Missing Data') END AS c,
         CASE WHEN p.variants = 1 THEN coalesce(substring(r.State, 1, 100), 'Missing Data') END AS s,
         CASE WHEN p.variants = 1 THEN coalesce(r.ZipCode, 0) END AS z
  FROM per p
  JOIN days dy ON dy.d = p.SnapshotDate
  LEFT JOIN raw r ON p.variants = 1 AND r.SnapshotDate = p.SnapshotDate AND r.ID = p.ID),
ev2 AS (
  SELECT ev.*, idx - row_number() OVER (PARTITION BY ID ORDER BY idx) AS g,
         lead(idx) OVER (PARTITION BY ID ORDER BY idx) AS next_idx
  FROM ev),
pe AS (
  SELECT ID, idx, n, c, s, z, g,
         lag(idx) OVER w AS pidx, lag(g) OVER w AS pg, lag(n) OVER w AS pn,
         lag(c) OVER w AS pc, lag(s) OVER w AS ps, lag(z) OVER w AS pz
  FROM ev2 WHERE NOT skip
  WINDOW w AS (PARTITION BY ID ORDER BY idx)),
opens AS (
  SELECT ID, idx FROM pe
  WHERE pidx IS NULL OR pg <> g OR pn <> n OR pc <> c OR ps <> s OR pz <> z),
ev3 AS (
  SELECT e.*, o.idx IS NOT NULL AS is_open,
         sum(CASE WHEN o.idx IS NOT NULL THEN 1 ELSE 0 END)
           OVER (PARTITION BY e.ID ORDER BY e.idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS vid,
         (e.next_idx IS NULL AND e.idx < (SELECT m FROM last_day)) OR e.next_idx > e.idx + 1 AS gap_after
  FROM ev2 e LEFT JOIN opens o ON o.ID = e.ID AND o.idx = e.idx),
ver AS (
  SELECT ID, vid,
         max(CASE WHEN is_open THEN d END) AS StartDate,
         max(CASE WHEN is_open THEN n END) AS n, max(CASE WHEN is_open THEN c END) AS c,
         max(CASE WHEN is_open THEN s END) AS s, max(CASE WHEN is_open THEN z END) AS z,
         min(CASE WHEN gap_after THEN idx + 1 END) AS absent_idx
  FROM ev3 WHERE vid > 0 GROUP BY ID, vid),
ver2 AS (
  SELECT v.*, lead(v.StartDate) OVER (PARTITION BY v.ID ORDER BY v.vid) AS next_start, a.d AS absent_day
  FROM ver v LEFT JOIN days a ON a.idx = v.absent_idx),
hist AS (
  SELECT CAST(row_number() OVER (ORDER BY StartDate, ID) AS BIGINT) AS PatientKey, ID AS PatientID,
         n AS PatientFullName, c AS PatientCity, s AS PatientState, CAST(z AS INTEGER) AS PatientZipCode,
         StartDate,
         CASE WHEN absent_day IS NULL THEN next_start WHEN next_start IS NULL THEN absent_day
              ELSE least(absent_day, next_start) END AS EndDate
  FROM ver2),
h AS (SELECT *, CASE WHEN EndDate IS NULL THEN 1 ELSE 0 END AS IsCurrent FROM hist)
SELECT 'is_current_domain' AS "check", CAST(count(*) FILTER (WHERE IsCurrent IS NOT NULL AND IsCurrent NOT IN (0, 1)) AS BIGINT) AS violations FROM h
UNION ALL
SELECT 'two_current', CAST(count(*) AS BIGINT) FROM (SELECT PatientID FROM h WHERE IsCurrent = 1 GROUP BY PatientID HAVING count(*) > 1)
UNION ALL
SELECT 'overlap', CAST((SELECT count(*) FROM h a JOIN h b ON a.PatientID = b.PatientID AND a.PatientKey < b.PatientKey
        AND a.StartDate < coalesce(b.EndDate, DATE '9999-12-31') AND b.StartDate < coalesce(a.EndDate, DATE '9999-12-31')
        AND coalesce(a.EndDate, DATE '9999-12-31') > a.StartDate AND coalesce(b.EndDate, DATE '9999-12-31') > b.StartDate)
      + (SELECT count(*) FROM h WHERE EndDate < StartDate) AS BIGINT)
