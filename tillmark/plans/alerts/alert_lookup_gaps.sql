-- uses: active_vendor_users, alert_document_download
SELECT (DATE '2022-12-04' - 7 * unnest(range(52))::INT)::VARCHAR AS alert_week, user_id FROM active_vendor_users
EXCEPT
SELECT alert_week, user_id FROM alert_document_download
