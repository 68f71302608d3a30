WITH RECURSIVE marks AS (
    SELECT DISTINCT product_id, kind,
        translate(trim(text, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS mark
    FROM (UNPIVOT wh_dim_product ON barcode, product_name INTO NAME kind VALUE text)
),
links AS (
    SELECT DISTINCT a.product_id, b.product_id AS other_id FROM marks a JOIN marks b USING (kind, mark) WHERE mark <> ''
),
reached (product_id, other_id) AS (
    SELECT product_id, product_id FROM wh_dim_product
    UNION
    SELECT reached.product_id, links.other_id FROM reached JOIN links ON links.product_id = reached.other_id
)
SELECT product_id, min(other_id) AS group_id, count(DISTINCT other_id) AS group_size FROM reached GROUP BY product_id
