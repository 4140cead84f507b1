-- uses: sales_with_promotions
SELECT DISTINCT user_id
FROM vendor_users SEMI JOIN sales_with_promotions USING (vendor_id)
WHERE user_id IS NOT NULL AND vendor_flag = 'Y'
