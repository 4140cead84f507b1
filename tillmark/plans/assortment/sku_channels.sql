SELECT DISTINCT sku_id, channel FROM assortment
