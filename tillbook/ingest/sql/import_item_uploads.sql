WITH cut AS (
    SELECT upload_line_id,
           [trim(part, ' ') FOR part IN string_split(coalesce(raw_line, ''), ',')] AS parts
    FROM shop_item_uploads
), parsed AS (
    SELECT upload_line_id, parts = [''] OR parts[1] = 'order_item_id' AS is_skipped,
           [if(part SIMILAR TO '-?[0-9]+', try_cast(part AS BIGINT), NULL) FOR part IN parts[:4]]
               AS numbers,
           try_cast(numbers[4] AS INTEGER) AS pieces,
           if(parts[5] SIMILAR TO '-?[0-9]+(\.[0-9][0-9]?)?',
              try_cast(parts[5] AS DECIMAL(12, 2)), NULL) AS price,
           [part = '' FOR part IN parts] = [numbers[1] IS NULL, numbers[2] IS NULL,
               numbers[3] IS NULL, pieces IS NULL, price IS NULL] AS is_readable
    FROM cut
)
SELECT upload_line_id,
       CASE WHEN is_skipped THEN 'skipped'
            WHEN NOT is_readable THEN 'malformed'
            WHEN numbers[1] IS NULL THEN 'missing_key'
            WHEN numbers[1] IN (SELECT order_item_id FROM shop_order_items) THEN 'existing_key'
            WHEN upload_line_id > min(upload_line_id) OVER (PARTITION BY is_readable, numbers[1])
                THEN 'repeated_key'
            ELSE 'loaded' END AS outcome,
       if(is_readable, numbers[1], NULL) AS order_item_id,
       if(is_readable, numbers[2], NULL) AS order_id,
       if(is_readable, numbers[3], NULL) AS product_id,
       if(is_readable, pieces, NULL) AS quantity,
       if(is_readable, price, NULL)::DOUBLE AS unit_price
FROM parsed
