-- The category lines with exactly four fields, once trailing empty fields are dropped.
SELECT file_name, line_no, fields[1] AS productId, fields[2] AS categoryId, fields[3] AS arbo, fields[4] AS docId
FROM (SELECT *, string_split(rtrim(line, ';'), ';') AS fields FROM category_lines)
WHERE len(fields) = 4
