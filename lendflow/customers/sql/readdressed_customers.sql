WITH corrections AS {{address_standardization}}
SELECT m.* REPLACE (c.address_line1 AS address_line1, c.address_line2 AS address_line2,
                    c.city AS city, c.state_code AS state_code,
                    c.zip5 || coalesce('-' || c.zip4, '') AS zip_code,
                    c.standardized_at AS last_updated)
FROM customer_master m JOIN corrections c USING (customer_id)
UNION ALL
FROM customer_master ANTI JOIN corrections USING (customer_id)
