SELECT DISTINCT sku_id, store_id, vendor_id, dept_id FROM assortment WHERE updated_ts::DATE = DATE '2022-12-13'
