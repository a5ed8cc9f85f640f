-- uses: paid_cards, metered_records, product_terms
SELECT
    product_id,
    count(*) AS cards,
    count(*) FILTER (card_gb <= 0) AS idle_cards,
    count(*) FILTER (card_gb > package_gb) AS over_cards,
    sum(card_gb) AS usage_gb,
    max(card_gb) AS max_card_gb
FROM (
    SELECT product_id, imsi, coalesce(sum(gb), 0) AS card_gb
    FROM (SELECT DISTINCT product_id, imsi FROM paid_cards)
    LEFT JOIN (FROM metered_records WHERE usage_year = 2025 AND usage_month = 3) USING (product_id, imsi)
    GROUP BY ALL
)
JOIN product_terms USING (product_id)
GROUP BY product_id
