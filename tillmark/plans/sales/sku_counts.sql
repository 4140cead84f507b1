-- uses: sold_since, active_assortment
SELECT (SELECT count(DISTINCT sku_id) FROM sold_since WHERE sale_date <= DATE '2022-12-13') AS sold_skus,
       (SELECT count(DISTINCT sku_id) FROM assortment
        WHERE run_ts::DATE BETWEEN DATE '2022-01-01' AND DATE '2022-12-13' AND assorted AND promoted) AS promoted_skus,
       (SELECT count(DISTINCT sku_id) FROM active_assortment) AS active_skus
