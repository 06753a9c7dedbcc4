WITH
-- include visits
-- include billed
SELECT facility_id, date_trunc('quarter', target_date)::DATE AS quarter_start, count(*) AS line_count,
    count(*) FILTER (price_asked > list_price) AS overpriced_lines,
    sum(qty_provided * greatest(price_asked - list_price, 0))::DECIMAL(38, 2) AS excess,
    (100 * sum(qty_provided * price_asked) / nullif(sum(qty_provided * list_price), 0))
        ::DECIMAL(38, 9)::DECIMAL(38, 2) AS price_index
FROM priced WHERE listed AND list_price > 0
GROUP BY ALL
