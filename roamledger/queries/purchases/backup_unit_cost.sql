-- uses: sim_inventory
SELECT
    country_code,
    count(*) AS packs,
    coalesce(sum(imsi_num), 0)::BIGINT AS cards,
    coalesce(sum(imsi_num * unit_cost_usd) / nullif(cards, 0), 0) AS unit_cost_usd
FROM sim_inventory
WHERE pack_role = 'backup' AND country_code IS NOT NULL
GROUP BY country_code
