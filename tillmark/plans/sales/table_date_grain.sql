SELECT *, (calendar_date - lag(calendar_date) OVER (PARTITION BY source ORDER BY calendar_date))::INT
              AS days_since_previous
FROM (
    SELECT 'sales' AS source, sale_date AS calendar_date FROM daily_sales WHERE sale_date > DATE '2022-10-01'
    UNION
    SELECT 'inventory', run_ts::DATE FROM assortment WHERE run_ts IS NOT NULL
)
