-- Billing terms for March 2025.
SELECT
    product_id,
    coalesce(
        product_id NOT IN ('60011626', '60011749', '60011845', '60011982', '60011984', '60012166', '60012168')
            AND supplier_id NOT IN (2275, 2365, 2434, 2435),
        false
    ) AS billable,
    MAP {'1月': 31, '28天': 28, '30天': 30, '90天': 90}[billing_cycle] AS billing_days,
    31 / billing_days AS cycle_ratio,
    if(in_flux_package_amount > 60, 60, in_flux_package_amount) AS package_gb,
    coalesce(
        package_price_withusd,
        package_price * if(balance_currency = 'USD', balance_rate, settle_accounts_rate)
    ) AS price_usd
FROM sim_products
