-- Export data lines sent more than once, with the first place they occur.
SELECT line, count(*) AS n, count(DISTINCT file_name) AS n_files,
       arg_min(file_name, (file_name, line_no)) AS first_file, arg_min(line_no, (file_name, line_no)) AS first_line_no
FROM export_lines WHERE line_no > 1 AND trim(line) <> ''
GROUP BY line HAVING count(*) > 1
