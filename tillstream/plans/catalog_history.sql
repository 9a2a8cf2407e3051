-- An interval lasts from a listing until the product's next export that omits the category.
WITH listings AS (
    SELECT DISTINCT lower(trim(fields[1], ' ')) AS product_id, fields[2] AS category_id, file_time
    FROM (SELECT *, string_split(rtrim(line, ';'), ';') AS fields FROM category_lines)
    WHERE len(fields) = 4 AND product_id NOT IN ('', 'productid') AND category_id <> ''
),
versions AS (
    SELECT product_id, file_time, list(category_id) AS categories FROM listings GROUP BY ALL
),
endings AS (
    SELECT listings.product_id, listings.category_id, listings.file_time, min(versions.file_time) AS valid_to
    FROM listings
    LEFT JOIN versions ON versions.product_id = listings.product_id
        AND versions.file_time > listings.file_time
        AND NOT list_contains(versions.categories, listings.category_id)
    GROUP BY ALL
)
SELECT product_id, category_id, min(file_time) AS valid_from, valid_to FROM endings GROUP BY ALL
