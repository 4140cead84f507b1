SELECT DISTINCT * FROM assortment WHERE status = 'ACTIVE' AND updated_ts::DATE = DATE '2022-12-13'
