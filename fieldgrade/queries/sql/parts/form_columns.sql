SELECT 'farmer' AS form, column_name AS name, column_type FROM (DESCRIBE farmer_submissions)
UNION ALL
SELECT 'retailer', column_name, column_type FROM (DESCRIBE retailer_submissions)
