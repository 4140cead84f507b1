SELECT DISTINCT sku_id, created_date, status FROM assortment
