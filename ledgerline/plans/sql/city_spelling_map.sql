SELECT raw_city, array_to_string(list_transform(
         regexp_extract_all(regexp_replace(raw_city, '^[\t\n\x0B\f\r\p{Z}\x{85}]+|[\t\n\x0B\f\r\p{Z}\x{85}]+$', '', 'g'),
                            '(\p{L}+|\P{L}+)'),
         lambda x: CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(x[1]) || lower(x[2:]) ELSE x END),
         '') AS city, rows
FROM (SELECT city AS raw_city, count(*) AS rows FROM customers WHERE city IS NOT NULL GROUP BY 1)
