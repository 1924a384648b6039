-- Product classes and shares of 2022, 2023 and 2024 side by side.
, yrs AS (SELECT DISTINCT enterprise, year(movement_date) AS year FROM hdr),
tot AS (
  SELECT enterprise, year(movement_detail_date) AS year,
         coalesce(sum(amount), 0) AS t_amount, coalesce(sum(line_profit), 0) AS t_profit
  FROM lines WHERE is_sale GROUP BY ALL
),
ps AS (
  SELECT enterprise, product_id, year(movement_detail_date) AS year,
         sum(amount) AS amount, sum(line_profit) AS profit
  FROM lines WHERE product_id IS NOT NULL GROUP BY ALL
),
base AS (
  SELECT p.enterprise, p.id_admin AS product_id, y.year, p.description,
         nullif(ps.amount, 0) AS amount, nullif(ps.profit, 0) AS profit,
         coalesce(t.t_amount, 0) AS t_amount, coalesce(t.t_profit, 0) AS t_profit
  FROM product p
  JOIN yrs y ON y.enterprise = p.enterprise AND y.year >= year(p.create_date)
  LEFT JOIN ps ON ps.enterprise = p.enterprise AND ps.product_id = p.id_admin AND ps.year = y.year
  LEFT JOIN tot t ON t.enterprise = p.enterprise AND t.year = y.year
),
ranked AS (
  SELECT *, amount IS NOT NULL AND amount <> 0 AS seller,
         sum(amount) OVER w AS run_a, sum(coalesce(profit, 0)) OVER w AS run_p
  FROM base
  WINDOW w AS (PARTITION BY enterprise, year, (amount IS NOT NULL AND amount <> 0)
               ORDER BY amount DESC, lower(description), product_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
cls AS (
  SELECT enterprise, product_id, CAST(year AS INTEGER) AS year,
    CASE WHEN NOT seller OR t_amount <= 0 THEN 0.0
         ELSE round(100.0 * CAST(amount AS DOUBLE) / CAST(t_amount AS DOUBLE), 5) END AS sales_percentage,
    CASE WHEN NOT seller THEN 100.0 WHEN t_amount <= 0 THEN 0.0
         ELSE round(100.0 * CAST(run_a AS DOUBLE) / CAST(t_amount AS DOUBLE), 5) END AS acc_sales_percentage,
    CASE WHEN NOT seller OR t_profit <= 0 THEN 0.0
         ELSE round(100.0 * CAST(coalesce(profit, 0) AS DOUBLE) / CAST(t_profit AS DOUBLE), 5) END AS profit_percentage,
    CASE WHEN NOT seller THEN 100.0 WHEN t_profit <= 0 THEN 0.0
         ELSE round(100.0 * CAST(run_p AS DOUBLE) / CAST(t_profit AS DOUBLE), 5) END AS acc_profit_percentage,
    CASE WHEN NOT seller THEN 'C' WHEN t_amount <= 0 THEN 'A'
         WHEN run_a * 100 <= t_amount * 80 THEN 'A' WHEN run_a * 100 <= t_amount * 95 THEN 'B'
         ELSE 'C' END AS sold_abc,
    CASE WHEN NOT seller THEN 'C' WHEN t_profit <= 0 THEN 'A'
         WHEN run_p * 100 <= t_profit * 80 THEN 'A' WHEN run_p * 100 <= t_profit * 95 THEN 'B'
         ELSE 'C' END AS profit_abc
  FROM ranked
)
,
fresh AS (
SELECT enterprise, product_id, year, sales_percentage, acc_sales_percentage,
       profit_percentage, acc_profit_percentage, sold_abc, profit_abc,
       CASE WHEN sold_abc = 'A' AND profit_abc = 'A' THEN 'AA' END AS top_products
FROM cls
)
, yrs2 AS (SELECT DISTINCT year(movement_date) AS year FROM hdr),
tot2 AS (
  SELECT year(movement_detail_date) AS year,
         coalesce(sum(amount), 0) AS t_amount, coalesce(sum(line_profit), 0) AS t_profit
  FROM lines WHERE is_sale GROUP BY ALL
),
ps2 AS (
  SELECT enterprise, product_id, year(movement_detail_date) AS year,
         sum(amount) AS amount, sum(line_profit) AS profit
  FROM lines WHERE product_id IS NOT NULL GROUP BY ALL
),
base2 AS (
  SELECT * FROM (
    SELECT p.enterprise, p.id_admin AS product_id, y.year, p.description,
           nullif(ps2.amount, 0) AS amount, nullif(ps2.profit, 0) AS profit,
           coalesce(t.t_amount, 0) AS t_amount, coalesce(t.t_profit, 0) AS t_profit
    FROM product p
    JOIN yrs2 y ON y.year >= year(p.create_date)
    LEFT JOIN ps2 ON ps2.enterprise = p.enterprise AND ps2.product_id = p.id_admin AND ps2.year = y.year
    LEFT JOIN tot2 t ON t.year = y.year
  ) WHERE amount IS NULL OR amount > 0
),
ranked2 AS (
  SELECT *, amount IS NOT NULL AND amount > 0 AS seller,
         sum(amount) OVER w AS run_a, sum(coalesce(profit, 0)) OVER w AS run_p
  FROM base2
  WINDOW w AS (PARTITION BY year, (amount IS NOT NULL AND amount > 0)
               ORDER BY amount DESC, lower(description), enterprise, product_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
cls2 AS (
  SELECT 'TODO' AS scope, enterprise, product_id, CAST(year AS INTEGER) AS year,
  CASE WHEN NOT seller OR t_amount <= 0 THEN 0.0 ELSE round(100.0 * CAST(amount AS DOUBLE) / CAST(t_amount AS DOUBLE), 5) END AS sales_percentage,
  CASE WHEN NOT seller THEN 100.0 WHEN t_amount <= 0 THEN 0.0 ELSE round(100.0 * CAST(run_a AS DOUBLE) / CAST(t_amount AS DOUBLE), 5) END AS acc_sales_percentage,
  CASE WHEN NOT seller OR t_profit <= 0 THEN 0.0 ELSE round(100.0 * CAST(coalesce(profit, 0) AS DOUBLE) / CAST(t_profit AS DOUBLE), 5) END AS profit_percentage,
  CASE WHEN NOT seller THEN 100.0 WHEN t_profit <= 0 THEN 0.0 ELSE round(100.0 * CAST(run_p AS DOUBLE) / CAST(t_profit AS DOUBLE), 5) END AS acc_profit_percentage,
  CASE WHEN NOT seller THEN 'C' WHEN t_amount <= 0 THEN 'A' WHEN run_a * 100 <= t_amount * 80 THEN 'A' WHEN run_a * 100 <= t_amount * 95 THEN 'B' ELSE 'C' END AS sold_abc,
  CASE WHEN NOT seller THEN 'C' WHEN t_profit <= 0 THEN 'A' WHEN run_p * 100 <= t_profit * 80 THEN 'A' WHEN run_p * 100 <= t_profit * 95 THEN 'B' ELSE 'C' END AS profit_abc
  FROM ranked2
)
,
pooled AS (
SELECT *, CASE WHEN sold_abc = 'A' AND profit_abc = 'A' THEN 'AA' END AS top_products FROM cls2
),
stored AS (SELECT enterprise AS scope, * FROM fresh UNION ALL BY NAME SELECT * FROM pooled)
SELECT scope, enterprise, product_id,
       max(CASE WHEN year = 2022 THEN sales_percentage END) AS sales_percentage_2022,
       max(CASE WHEN year = 2022 THEN acc_sales_percentage END) AS acc_sales_percentage_2022,
       max(CASE WHEN year = 2022 THEN sold_abc END) AS sold_abc_2022,
       max(CASE WHEN year = 2022 THEN profit_percentage END) AS profit_percentage_2022,
       max(CASE WHEN year = 2022 THEN acc_profit_percentage END) AS acc_profit_percentage_2022,
       max(CASE WHEN year = 2022 THEN profit_abc END) AS profit_abc_2022,
       max(CASE WHEN year = 2022 THEN top_products END) AS top_products_2022,
       max(CASE WHEN year = 2023 THEN sales_percentage END) AS sales_percentage_2023,
       max(CASE WHEN year = 2023 THEN acc_sales_percentage END) AS acc_sales_percentage_2023,
       max(CASE WHEN year = 2023 THEN sold_abc END) AS sold_abc_2023,
       max(CASE WHEN year = 2023 THEN profit_percentage END) AS profit_percentage_2023,
       max(CASE WHEN year = 2023 THEN acc_profit_percentage END) AS acc_profit_percentage_2023,
       max(CASE WHEN year = 2023 THEN profit_abc END) AS profit_abc_2023,
       max(CASE WHEN year = 2023 THEN top_products END) AS top_products_2023,
       max(CASE WHEN year = 2024 THEN sales_percentage END) AS sales_percentage_2024,
       max(CASE WHEN year = 2024 THEN acc_sales_percentage END) AS acc_sales_percentage_2024,
       max(CASE WHEN year = 2024 THEN sold_abc END) AS sold_abc_2024,
       max(CASE WHEN year = 2024 THEN profit_percentage END) AS profit_percentage_2024,
       max(CASE WHEN year = 2024 THEN acc_profit_percentage END) AS acc_profit_percentage_2024,
       max(CASE WHEN year = 2024 THEN profit_abc END) AS profit_abc_2024,
       max(CASE WHEN year = 2024 THEN top_products END) AS top_products_2024
FROM stored WHERE year IN (2022, 2023, 2024)
GROUP BY ALL
