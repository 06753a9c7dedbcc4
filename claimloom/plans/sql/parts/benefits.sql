-- Each product's first current benefit for a kind and code.
benefit AS (
    SELECT product_id, entry.*
    FROM (SELECT product_id, unnest(benefits) AS entry, generate_subscripts(benefits, 1) AS place FROM products)
    WHERE entry.validity_to IS NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, entry.kind, entry.code ORDER BY place) = 1
)
