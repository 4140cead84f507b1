-- uses: active_vendor_users
SELECT DISTINCT alert_week, user_id, payload
FROM alert_documents SEMI JOIN active_vendor_users USING (user_id)
WHERE payload NOT IN ('', '{}')
  AND alert_week IN (SELECT (DATE '2022-12-04' - 7 * back::INT)::VARCHAR FROM range(52) weeks (back))
