WITH c AS (
  SELECT DISTINCT book, sheet, row_num, col_num, kind, text, number FROM report_cells WHERE lower(trim(sheet)) = 'stock prices'
), h AS (
  SELECT book, sheet, lower(trim(text)) AS name, min(col_num) AS col_num FROM c WHERE row_num = 1 AND text IS NOT NULL GROUP BY ALL
), d AS (
  SELECT c.*, name, CASE WHEN kind = 's' THEN trim(text) END AS t, CASE WHEN kind IN ('n', 'f') THEN number
      WHEN kind = 's' AND regexp_full_match(trim(text), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN trim(text)::DOUBLE
      WHEN kind = 's' AND name = 'volume' AND regexp_full_match(trim(text), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[KM]')
        THEN trim(text)[:-2]::DOUBLE * CASE trim(text)[-1] WHEN 'K' THEN 1000 ELSE 1000000 END
      WHEN kind = 's' AND name = 'chg%' AND regexp_full_match(trim(text), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)%') THEN trim(text)[:-2]::DOUBLE / 100 END AS num
  FROM c LEFT JOIN h USING (book, sheet, col_num) WHERE row_num > 1
), r AS (
  SELECT *, CASE WHEN name = 'date' AND regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(t AS DATE)
      WHEN name = 'date' THEN DATE '1899-12-30' + trunc(num)::INTEGER END AS dt,
    name IN ('ticker', 'day', 'month') AS is_text,
    name IN ('ticker', 'date', 'day', 'month', 'price', 'open', 'high', 'low', 'volume', 'chg%') AND (number IS NOT NULL OR trim(text) <> '') AS filled
  FROM d
)
SELECT book, sheet, row_num, max(CASE WHEN name = 'ticker' THEN t END) AS ticker, max(CASE WHEN name = 'date' THEN dt END) AS trade_date, max(CASE WHEN name = 'day' THEN t END) AS day, max(CASE WHEN name = 'month' THEN t END) AS month, max(CASE WHEN name = 'price' THEN num END) AS price, max(CASE WHEN name = 'open' THEN num END) AS open, max(CASE WHEN name = 'high' THEN num END) AS high, max(CASE WHEN name = 'low' THEN num END) AS low, max(CASE WHEN name = 'volume' THEN num END) AS volume, max(CASE WHEN name = 'chg%' THEN num END) AS chg_pct,
  count_if(filled AND CASE WHEN is_text THEN t IS NULL WHEN name = 'date' THEN dt IS NULL ELSE num IS NULL END)::INTEGER AS bad_cells
FROM r GROUP BY book, sheet, row_num
