-- How the amount charged differs from the list price, per procedure.
SELECT p.ID AS ProcedureID, CAST(count(*) AS BIGINT) AS visits,
       CAST(count(*) FILTER (WHERE v.Charge <> p.Charge) AS BIGINT) AS differing,
       CAST(sum(v.Charge - p.Charge) AS DECIMAL(29,4)) AS diff_sum,
       CAST(max(abs(v.Charge - p.Charge)) AS DECIMAL(19,4)) AS max_abs_diff
FROM visits v JOIN procedures p ON v."Procedure" = p.ID
WHERE v.Charge IS NOT NULL AND p.Charge IS NOT NULL
GROUP BY p.ID
