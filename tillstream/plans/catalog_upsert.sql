-- Each product's categories as its newest export lists them; among repeated lines the last one wins.
WITH listings AS (
    SELECT lower(trim(fields[1], ' ')) AS product_id, fields[2] AS category_id, fields[3] AS arbo,
        fields[4] AS doc_id, file_time, file_name, line_no
    FROM (SELECT *, string_split(rtrim(line, ';'), ';') AS fields FROM category_lines)
    WHERE len(fields) = 4
)
SELECT product_id, category_id, arbo, doc_id, file_time AS updated_at
FROM listings
WHERE product_id NOT IN ('', 'productid') AND category_id <> ''
QUALIFY file_time = max(file_time) OVER (PARTITION BY product_id)
    AND row_number() OVER (PARTITION BY product_id, category_id, file_time ORDER BY file_name DESC, line_no DESC) = 1
