-- Procedure dimension: names and descriptions cut to 100, missing price 0.
SELECT CAST(row_number() OVER (ORDER BY ID) AS BIGINT) AS ProcedureKey, ID AS ProcedureID,
       coalesce(substring(Name, 1, 100), 'Missing Data') AS ProcedureName, coalesce(substring("Desc", 1, 100), 'Missing Data') AS ProcedureDesc,
       CAST(coalesce(Charge, 0) AS DECIMAL(19,4)) AS ProcedureCharge
FROM procedures
