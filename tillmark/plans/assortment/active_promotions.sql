SELECT sku_id, store_id, status, strategy, price AS sale_price, previous_price, begin_date, end_date,
       count(DISTINCT sku_id) OVER () AS promoted_skus
FROM assortment
WHERE run_ts::DATE = DATE '2022-12-13' AND assorted AND promoted
  AND DATE '2022-12-13' BETWEEN begin_date AND end_date
