-- Delivered files whose lines arrived more than once.
SELECT file_name, COUNT(DISTINCT line_no) AS lines, COUNT(*) AS "rows",
       COUNT(*) // COUNT(DISTINCT line_no) AS copies
FROM rating_drops GROUP BY file_name HAVING COUNT(*) > COUNT(DISTINCT line_no)
