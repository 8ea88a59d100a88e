-- One line per landed file for the load operator.
WITH dedup AS (
  SELECT DISTINCT ON (file_name, landed_at, line_no) file_name, landed_at, line_no, line
  FROM visit_lines
  WHERE (file_name, landed_at) IN (SELECT (file_name, max(landed_at)) FROM visit_lines GROUP BY file_name)),
fname AS (
  SELECT file_name,
         nullif(regexp_extract(file_name, '^(.+)/([^/]+)/([0-9]{8})Visits\.csv$', 2), '') AS site,
         CAST(try_strptime(nullif(regexp_extract(file_name, '^(.+)/([^/]+)/([0-9]{8})Visits\.csv$', 3), ''), '%Y%m%d') AS DATE) AS visit_day
  FROM (SELECT DISTINCT file_name FROM dedup)),
layouts(site, header, n) AS (VALUES
  ('Alder', 'Time,Patient,Doctor,Procedure,Charge', 5),
  ('Birch', 'Time,Patient,Clinic,Doctor,Procedure,Charge', 6),
  ('Cedar', 'Time,Clinic,Patient,Doctor,Procedure,Charge', 6)),
hdr AS (
  SELECT f.file_name, f.site, f.visit_day, h.line AS header_line,
         coalesce(l.header IS NOT NULL AND f.visit_day IS NOT NULL AND
           regexp_replace(regexp_replace(h.line, '^' || chr(65279), ''), '\r$', '') = l.header, false) AS header_ok,
         l.n
  FROM fname f
  LEFT JOIN (SELECT file_name, line FROM dedup WHERE line_no = 1) h ON h.file_name = f.file_name
  LEFT JOIN layouts l ON l.site = f.site),
split AS (
  SELECT d.file_name, d.line_no, h.site, h.visit_day, d.line, h.n,
         string_split(regexp_replace(d.line, '\r$', ''), ',') AS parts
  FROM dedup d JOIN hdr h ON h.file_name = d.file_name
  WHERE h.header_ok AND d.line_no >= 2),
bound AS (
  SELECT file_name, line_no, site, visit_day, line, len(parts) = n AS count_ok,
         nullif(trim(parts[1], ' '), '') AS "Time",
         CASE site WHEN 'Alder' THEN '1' WHEN 'Birch' THEN nullif(trim(parts[3], ' '), '') ELSE nullif(trim(parts[2], ' '), '') END AS Clinic,
         CASE site WHEN 'Cedar' THEN nullif(trim(parts[3], ' '), '') ELSE nullif(trim(parts[2], ' '), '') END AS Patient,
         CASE site WHEN 'Alder' THEN nullif(trim(parts[3], ' '), '') ELSE nullif(trim(parts[4], ' '), '') END AS Doctor,
         CASE site WHEN 'Alder' THEN nullif(trim(parts[4], ' '), '') ELSE nullif(trim(parts[5], ' '), '') END AS "Procedure",
         CASE site WHEN 'Alder' THEN nullif(trim(parts[5], ' '), '') ELSE nullif(trim(parts[6], ' '), '') END AS Charge
  FROM split),
typed AS (
  SELECT *,
         regexp_full_match("Time", '([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?') AS time_ok,
         CASE WHEN regexp_full_match(Clinic, '-?[0-9]+') THEN TRY_CAST(Clinic AS BIGINT) END AS c_no,
         CASE WHEN regexp_full_match(Patient, '-?[0-9]+') THEN TRY_CAST(Patient AS BIGINT) END AS p_id,
         CASE WHEN regexp_full_match(Doctor, '-?[0-9]+') THEN TRY_CAST(Doctor AS BIGINT) END AS d_id,
         CASE WHEN regexp_full_match("Procedure", '-?[0-9]+') THEN TRY_CAST("Procedure" AS BIGINT) END AS pr_id,
         CASE WHEN regexp_full_match(Charge, '-?[0-9]+(\.[0-9]{1,4})?') THEN TRY_CAST(Charge AS DECIMAL(19,4)) END AS charge_value
  FROM bound WHERE count_ok),
judged AS (
  SELECT *,
         CASE WHEN "Time" IS NULL OR Clinic IS NULL OR Patient IS NULL OR Doctor IS NULL OR "Procedure" IS NULL OR Charge IS NULL THEN 'empty'
              WHEN NOT time_ok THEN 'time'
              WHEN c_no IS NULL OR abs(c_no) > 92233720368547758 OR p_id IS NULL OR d_id IS NULL OR pr_id IS NULL OR charge_value IS NULL THEN 'number'
         END AS reason
  FROM typed),
parsed AS (
  SELECT file_name, CAST(line_no AS INTEGER) AS line_no,
         CAST(visit_day AS TIMESTAMP)
           + to_seconds(CAST(split_part("Time", ':', 1) AS BIGINT) * 3600 + CAST(split_part("Time", ':', 2) AS BIGINT) * 60
                        + coalesce(TRY_CAST(nullif(split_part("Time", ':', 3), '') AS BIGINT), 0)) AS "Date",
         c_no * 100 AS Clinic, p_id AS Patient, d_id AS Doctor, pr_id AS "Procedure", charge_value AS Charge
  FROM judged WHERE reason IS NULL),
landings AS (SELECT file_name, count(DISTINCT landed_at) AS landings, min(landed_at) AS first_landed_at,
                    max(landed_at) AS last_landed_at FROM visit_lines GROUP BY file_name),
data AS (SELECT file_name, count(*) FILTER (WHERE line_no >= 2) AS data_lines FROM dedup GROUP BY file_name),
valid AS (SELECT file_name, count(*) AS valid_rows FROM parsed GROUP BY file_name)
SELECT l.file_name, h.site, h.visit_day, CAST(l.landings AS BIGINT) AS landings, l.first_landed_at, l.last_landed_at,
       CAST(floor(epoch(l.first_landed_at - CAST(h.visit_day AS TIMESTAMP)) / 3600) AS BIGINT) AS delay_hours,
       CAST(coalesce(d.data_lines, 0) AS BIGINT) AS data_lines, coalesce(h.header_ok, false) AS header_ok,
       CAST(coalesce(v.valid_rows, 0) AS BIGINT) AS valid_rows,
       CAST(coalesce(d.data_lines, 0) - coalesce(v.valid_rows, 0) AS BIGINT) AS rejected_rows
FROM landings l
LEFT JOIN hdr h ON h.file_name = l.file_name
LEFT JOIN data d ON d.file_name = l.file_name
LEFT JOIN valid v ON v.file_name = l.file_name
