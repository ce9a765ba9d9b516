-- Distinct first six characters of the *.zip archive file names.
SELECT DISTINCT substr(string_split(path, '/')[-1], 1, 6) AS month
FROM day_archives WHERE string_split(path, '/')[-1] LIKE '%.zip'
