SELECT * EXCLUDE (squares)
FROM (
    SELECT
        poc,
        cut.month AS shift_month,
        count(*) FILTER (m.month < cut.month) AS months_before,
        count(*) FILTER (m.month >= cut.month) AS months_after,
        avg(m.price) FILTER (m.month < cut.month) AS price_before,
        avg(m.price) FILTER (m.month >= cut.month) AS price_after,
        months_before * var_pop(m.price) FILTER (m.month < cut.month)
            + months_after * var_pop(m.price) FILTER (m.month >= cut.month) AS squares
    FROM monthly_node_prices cut
    JOIN monthly_node_prices m USING (poc)
    GROUP BY poc, cut.month
)
WHERE months_before >= 6 AND months_after >= 6
QUALIFY row_number() OVER (PARTITION BY poc ORDER BY squares, shift_month) = 1
