-- Uncanceled sale amount and profit per company and pooled, per line year.
, per AS (
  SELECT enterprise AS scope, CAST(year(movement_detail_date) AS INTEGER) AS year,
         sum(amount) AS total_amount, sum(line_profit) AS total_profit
  FROM lines WHERE is_sale GROUP BY ALL
)
SELECT scope, year, CAST(total_amount AS DECIMAL(38,5)) AS total_amount,
       CAST(total_profit AS DECIMAL(38,5)) AS total_profit FROM per
UNION ALL
SELECT 'TODO', year, CAST(sum(total_amount) AS DECIMAL(38,5)), CAST(sum(total_profit) AS DECIMAL(38,5))
FROM per GROUP BY year
