-- Calendar from 2000-01-01 to 2020-12-31.
SELECT CAST(strftime(x, '%Y%m%d') AS INTEGER) AS DateKey, x AS FullDate,
       strftime(x, '%Y - %B - %-d') AS FullDateName, CAST(month(x) AS INTEGER) AS MonthID,
       strftime(x, '%B - %Y') AS MonthName, CAST(year(x) AS INTEGER) AS YearID,
       CAST(year(x) AS VARCHAR) AS YearName
FROM generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2020-12-31', INTERVAL 1 DAY) t(x)
