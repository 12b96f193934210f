WITH s AS (SELECT DISTINCT * FROM sheet_cells WHERE lower(trim(sheet)) = 'purchase data'),
h AS (SELECT book, sheet, col_num, CASE trim(text) WHEN 'Customer' THEN 'customer' WHEN 'Candies (#)' THEN 'candies'
        WHEN 'Mangoes (Kg)' THEN 'mangoes_kg' WHEN 'Milk Packets (#)' THEN 'milk_packets' WHEN 'Payment (Rs)' THEN 'payment_rs' END AS field
      FROM s WHERE row_num = 1),
d AS (SELECT s.*, h.field,
        CASE WHEN kind IN ('n', 'f') THEN number
             WHEN kind = 's' AND regexp_full_match(trim(text), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN trim(text)::DOUBLE END AS num,
        CASE WHEN kind = 's' THEN trim(text) END AS txt
      FROM s LEFT JOIN h ON s.book = h.book AND s.sheet = h.sheet AND s.col_num = h.col_num AND h.field IS NOT NULL
      WHERE s.row_num > 1)
SELECT book, sheet, row_num::INT AS row_num,
       max(txt) FILTER (WHERE field = 'customer') AS customer,
       max(num) FILTER (WHERE field = 'candies') AS candies, max(num) FILTER (WHERE field = 'mangoes_kg') AS mangoes_kg,
       max(num) FILTER (WHERE field = 'milk_packets') AS milk_packets, max(num) FILTER (WHERE field = 'payment_rs') AS payment_rs,
       count(*) FILTER (WHERE field IS NOT NULL AND (number IS NOT NULL OR coalesce(text, '') <> '') AND ((field = 'customer' AND txt IS NULL) OR (field <> 'customer' AND num IS NULL)))::INT AS bad_cells
FROM d GROUP BY book, sheet, row_num
