SELECT 'farmer' AS form, mfid_key AS respondent_key, cms_network AS heads, * FROM farmer_submissions
UNION ALL BY NAME
SELECT 'retailer' AS form, rtid_key AS respondent_key, cs_customer AS heads, * FROM retailer_submissions
