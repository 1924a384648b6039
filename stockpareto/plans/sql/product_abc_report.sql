-- uses group_views. Product report from 2024-01-01 through 2024-06-30, no filters: the first page of 10 rows.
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
stored AS (SELECT enterprise AS scope, * FROM fresh UNION ALL BY NAME SELECT * FROM pooled),
pnames AS (
  SELECT p.enterprise, p.id_admin AS product_id, p.code, p.description, p.family_id, p.subfamily_id,
         f.nombre AS family_name, s.nombre AS subfamily_name, b.nombre AS brand_name, pc.catalog AS catalog_name
  FROM product p
  LEFT JOIN (SELECT DISTINCT enterprise, id, nombre FROM linea) f ON f.enterprise = p.enterprise AND f.id = p.family_id
  LEFT JOIN (SELECT DISTINCT enterprise, id, nombre FROM sublinea) s ON s.enterprise = p.enterprise AND s.id = p.subfamily_id
  LEFT JOIN (SELECT DISTINCT enterprise, id, nombre FROM productomarca) b ON b.enterprise = p.enterprise AND b.id = p.brand_id
  LEFT JOIN prodcat pc ON pc.enterprise = p.enterprise AND pc.id_admin = p.id_admin
),
rng AS (
  SELECT m.enterprise, m.catalog, m.family_id, m.subfamily_id,
         sum(l.amount) AS a, sum(l.line_profit) AS p, sum(l.quantity) AS u
  FROM lines l JOIN members m ON m.enterprise = l.enterprise AND m.product_id = l.product_id
  WHERE l.is_sale AND l.movement_detail_date >= TIMESTAMP '2024-01-01'
    AND l.movement_detail_date < TIMESTAMP '2024-07-01'
  GROUP BY ALL
),
hist AS (
  SELECT scope, enterprise, product_id,
         map(list(CAST(year AS INTEGER) ORDER BY year),
             list(struct_pack(sales_percentage := sales_percentage, acc_sales_percentage := acc_sales_percentage,
                              sold_abc := sold_abc, profit_percentage := profit_percentage,
                              acc_profit_percentage := acc_profit_percentage, profit_abc := profit_abc,
                              top_products := top_products) ORDER BY year)) AS stats
  FROM stored WHERE year BETWEEN 2024 AND 2024 GROUP BY ALL
),
rows_ AS (
  SELECT s.scope, s.enterprise, s.product_id, s.year, n.code, n.description, n.family_name, n.subfamily_name,
         n.brand_name, n.catalog_name,
         CAST(coalesce(r.a, 0) AS DECIMAL(38,5)) AS total_amount,
         CAST(coalesce(r.p, 0) AS DECIMAL(38,5)) AS profit,
         CAST(coalesce(r.u, 0) AS DECIMAL(38,5)) AS units_sold, h.stats
  FROM stored s
  JOIN pnames n ON n.enterprise = s.enterprise AND n.product_id = s.product_id
  LEFT JOIN rng r ON r.enterprise = s.enterprise AND r.catalog = n.catalog_name AND r.family_id = n.family_id
                 AND r.subfamily_id = n.subfamily_id
  LEFT JOIN hist h ON h.scope = s.scope AND h.enterprise = s.enterprise AND h.product_id = s.product_id
),
ordered AS (
  SELECT *, row_number() OVER (ORDER BY total_amount DESC, lower(description), scope, enterprise, product_id, year)
            AS position, count(*) OVER () AS n
  FROM rows_
)
SELECT scope, enterprise, product_id, CAST(year AS INTEGER) AS year, code, description, family_name, subfamily_name,
       brand_name, catalog_name, total_amount, profit, units_sold, stats, CAST(position AS BIGINT) AS position,
       CAST(ceil(n / 10) AS BIGINT) AS n_pages
FROM ordered WHERE position <= 10
