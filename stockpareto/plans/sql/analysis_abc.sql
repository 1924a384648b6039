-- uses group_views. Group analysis per company at as_of 2024-07-15 (divisor 12 before 2024, 6 in 2024).
, kp AS (
  SELECT v.*, inventory_close_p AS actual_inventory,
    CASE WHEN d > 0 THEN CAST(total_amount AS DOUBLE) / d ELSE 0 END AS sam,
    CASE WHEN d > 0 THEN CAST(profit AS DOUBLE) / d ELSE 0 END AS pam,
    CASE WHEN d > 0 AND total_amount <> 0 THEN CAST(total_amount - profit AS DOUBLE) / d ELSE 0 END AS asc_,
    CASE WHEN d > 0 THEN CAST(coalesce(scu, 0) AS DOUBLE) / d ELSE 0 END AS iau,
    CASE WHEN d > 0 THEN CAST(coalesce(scv, 0) AS DOUBLE) / d ELSE 0 END AS iap
  FROM gvals v JOIN gy_company c USING (enterprise, catalog, family_id, subfamily_id, year)
),
ranked AS (
  SELECT *, total_amount > 0 AS seller,
    sum(CASE WHEN total_amount > 0 THEN total_amount END) OVER (PARTITION BY enterprise, year) AS t_amount,
    sum(CASE WHEN total_amount > 0 THEN profit END) OVER (PARTITION BY enterprise, year) AS t_profit,
    sum(total_amount) OVER w AS run_a, sum(profit) OVER w AS run_p
  FROM kp
  WINDOW w AS (PARTITION BY enterprise, year, total_amount > 0
               ORDER BY total_amount DESC, catalog, family_id, subfamily_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
cls AS (
  SELECT enterprise, catalog, family_id, subfamily_id, CAST(year AS INTEGER) AS year,
    total_amount, profit, units_sold, months AS months,
    inventory_close_u, inventory_close_p, actual_inventory,
    round(sam, 5) AS sold_average_month, round(pam, 5) AS profit_average_month,
    round(asc_, 5) AS average_selling_cost, round(iau, 5) AS inventory_average_u,
    round(iap, 5) AS inventory_average_p,
    CAST(round(CASE WHEN asc_ = 0 THEN 0 ELSE CAST(actual_inventory AS DOUBLE) / asc_ * 30 END) AS INTEGER) AS inventory_days,
    round(CASE WHEN iap = 0 THEN 0 ELSE pam / iap END, 5) AS monthly_roi,
  CASE WHEN NOT seller OR t_amount <= 0 THEN 0.0 ELSE round(100.0 * CAST(total_amount AS DOUBLE) / CAST(t_amount AS DOUBLE), 5) END AS sales_percentage,
  CASE WHEN NOT seller THEN 100.0 WHEN t_amount <= 0 THEN 0.0 ELSE round(100.0 * CAST(run_a AS DOUBLE) / CAST(t_amount AS DOUBLE), 5) END AS acc_sales_percentage,
  CASE WHEN NOT seller OR t_profit <= 0 THEN 0.0 ELSE round(100.0 * CAST(coalesce(profit, 0) AS DOUBLE) / CAST(t_profit AS DOUBLE), 5) END AS profit_percentage,
  CASE WHEN NOT seller THEN 100.0 WHEN t_profit <= 0 THEN 0.0 ELSE round(100.0 * CAST(run_p AS DOUBLE) / CAST(t_profit AS DOUBLE), 5) END AS acc_profit_percentage,
  CASE WHEN NOT seller THEN 'C' WHEN t_amount <= 0 THEN 'A' WHEN run_a * 100 <= t_amount * 80 THEN 'A' WHEN run_a * 100 <= t_amount * 95 THEN 'B' ELSE 'C' END AS sold_abc,
  CASE WHEN NOT seller THEN 'C' WHEN t_profit <= 0 THEN 'A' WHEN run_p * 100 <= t_profit * 80 THEN 'A' WHEN run_p * 100 <= t_profit * 95 THEN 'B' ELSE 'C' END AS profit_abc
  FROM ranked
)
SELECT *, CASE WHEN sold_abc = 'A' AND profit_abc = 'A' THEN 'AA' END AS top_products FROM cls
