-- Raw data files whose lines were loaded more than once.
SELECT source_file, count(*) AS loaded_rows, count(DISTINCT source_row_number) AS distinct_rows,
       count(*) - count(DISTINCT source_row_number) AS repeated_rows, max(source_row_number) AS max_row_number,
       count(*) = count(DISTINCT source_row_number) AS "unique"
FROM source_rows GROUP BY source_file
