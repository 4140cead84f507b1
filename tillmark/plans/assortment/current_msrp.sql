SELECT *, count(*) OVER (PARTITION BY sku_id, store_id) AS versions
FROM (
    SELECT DISTINCT sku_id, store_id, msrp, begin_date, end_date
    FROM assortment
    WHERE updated_ts::DATE = DATE '2022-12-13' AND msrp IS NOT NULL
      AND DATE '2022-12-13' BETWEEN begin_date AND end_date
)
