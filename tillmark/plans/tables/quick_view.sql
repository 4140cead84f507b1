SELECT (row_number() OVER (ORDER BY sale_date DESC, amount DESC, load_date, ly_amount, ly_units, return_amount,
                                    return_units, sku_id, store_id, units, vendor_id))::INT AS row_no,
       count(*) OVER () AS table_rows, *
FROM daily_sales
QUALIFY row_no <= 100
