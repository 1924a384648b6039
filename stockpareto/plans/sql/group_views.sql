-- Catalog links, complete groups, group-years and the per-month measures of
-- each group-year, each month stated directly over the lines.
, codes AS (
  SELECT DISTINCT catalog, code FROM catalog_codes WHERE catalog IS NOT NULL AND code IS NOT NULL
),
canon AS (
  SELECT strip_accents(lower(catalog)) AS ck, min(catalog) AS canonical FROM codes GROUP BY 1
),
code_win AS (
  SELECT strip_accents(lower(c.code)) AS code_key, arg_max(n.canonical, lower(n.canonical)) AS catalog
  FROM codes c JOIN canon n ON n.ck = strip_accents(lower(c.catalog)) GROUP BY 1
),
prodcat AS (
  SELECT p.*, w.catalog FROM product p LEFT JOIN code_win w ON w.code_key = strip_accents(lower(p.code))
),
members AS (
  SELECT enterprise, id_admin AS product_id, catalog, family_id, subfamily_id, create_date
  FROM prodcat WHERE catalog IS NOT NULL
),
grp AS (
  SELECT enterprise, catalog, family_id, subfamily_id,
         min(year(create_date)) AS first_year, count(*) AS n_products
  FROM members GROUP BY ALL
),
lyears AS (SELECT DISTINCT enterprise, year(movement_detail_date) AS year FROM lines),
gy_company AS (
  SELECT g.enterprise, g.catalog, g.family_id, g.subfamily_id, y.year
  FROM grp g JOIN lyears y ON y.enterprise = g.enterprise AND y.year >= g.first_year
),
gy_pooled AS (
  SELECT g.enterprise, g.catalog, g.family_id, g.subfamily_id, y.year
  FROM grp g JOIN (SELECT DISTINCT year FROM lyears) y ON y.year >= g.first_year
),
gy AS (SELECT * FROM gy_pooled),
ml AS (
  SELECT l.*, m.catalog, m.family_id, m.subfamily_id,
         year(l.movement_detail_date) AS ly, month(l.movement_detail_date) AS lm
  FROM lines l JOIN members m ON m.enterprise = l.enterprise AND m.product_id = l.product_id
),
gsales AS (
  SELECT gy.enterprise, gy.catalog, gy.family_id, gy.subfamily_id, gy.year,
         CAST(coalesce(sum(ml.amount), 0) AS DECIMAL(38,5)) AS total_amount,
         CAST(CASE WHEN coalesce(sum(ml.line_profit), 0) < 0 THEN -round(-(coalesce(sum(ml.line_profit), 0)), 5) ELSE round(coalesce(sum(ml.line_profit), 0), 5) END AS DECIMAL(38,5)) AS profit,
         coalesce(sum(ml.quantity), 0) AS units_exact
  FROM gy LEFT JOIN ml ON ml.enterprise = gy.enterprise AND ml.catalog = gy.catalog
     AND ml.family_id = gy.family_id AND ml.subfamily_id = gy.subfamily_id
     AND ml.ly = gy.year AND ml.is_sale
  GROUP BY ALL
),
gym AS (SELECT gy.*, t.month FROM gy, range(1, 13) t(month)),
gflow AS (
  SELECT gym.enterprise, gym.catalog, gym.family_id, gym.subfamily_id, gym.year, gym.month,
         CAST(coalesce(sum(ml.quantity), 0) AS DECIMAL(38,5)) AS units,
         CAST(coalesce(sum(ml.amount), 0) AS DECIMAL(38,5)) AS amount
  FROM gym LEFT JOIN ml ON ml.enterprise = gym.enterprise AND ml.catalog = gym.catalog
     AND ml.family_id = gym.family_id AND ml.subfamily_id = gym.subfamily_id
     AND ml.ly = gym.year AND ml.lm = gym.month AND ml.is_stock
  GROUP BY ALL
),
gsaleflow AS (
  SELECT gym.enterprise, gym.catalog, gym.family_id, gym.subfamily_id, gym.year, gym.month,
         CAST(coalesce(sum(ml.quantity), 0) AS DECIMAL(38,5)) AS units,
         CAST(coalesce(sum(ml.amount), 0) AS DECIMAL(38,5)) AS amount
  FROM gym LEFT JOIN ml ON ml.enterprise = gym.enterprise AND ml.catalog = gym.catalog
     AND ml.family_id = gym.family_id AND ml.subfamily_id = gym.subfamily_id
     AND ml.ly = gym.year AND ml.lm = gym.month AND ml.is_sale
  GROUP BY ALL
),
gledger AS (
  SELECT gym.enterprise, gym.catalog, gym.family_id, gym.subfamily_id, gym.year, gym.month,
         CAST(coalesce(sum(CASE ml.sign WHEN 1 THEN ml.quantity WHEN -1 THEN -ml.quantity ELSE 0 END), 0) AS DECIMAL(38,5)) AS closing_units,
         CAST(CASE WHEN coalesce(sum(CASE ml.sign WHEN 1 THEN ml.stock_value WHEN -1 THEN -ml.stock_value ELSE 0 END), 0) < 0 THEN -round(-(coalesce(sum(CASE ml.sign WHEN 1 THEN ml.stock_value WHEN -1 THEN -ml.stock_value ELSE 0 END), 0)), 5) ELSE round(coalesce(sum(CASE ml.sign WHEN 1 THEN ml.stock_value WHEN -1 THEN -ml.stock_value ELSE 0 END), 0), 5) END
              AS DECIMAL(38,5)) AS closing_value
  FROM gym LEFT JOIN ml ON ml.enterprise = gym.enterprise AND ml.catalog = gym.catalog
     AND ml.family_id = gym.family_id AND ml.subfamily_id = gym.subfamily_id AND ml.is_stock
     AND ml.movement_detail_date < (make_date(gym.year, gym.month, 1) + INTERVAL 1 MONTH)
  GROUP BY ALL
),
gvals AS (
  SELECT s.enterprise, s.catalog, s.family_id, s.subfamily_id, s.year,
         s.total_amount, s.profit, CAST(round(s.units_exact) AS INTEGER) AS units_sold,
         list(struct_pack(month_sale_u := f.units, month_sale_p := f.amount,
                          inventory_close_u := l.closing_units, inventory_close_p := l.closing_value)
              ORDER BY f.month) AS months,
         list(struct_pack(month_sale_u := sf.units, month_sale_p := sf.amount,
                          inventory_close_u := l.closing_units, inventory_close_p := l.closing_value)
              ORDER BY f.month) AS months_sales_only,
         max(CASE WHEN f.month = 12 THEN l.closing_units END) AS inventory_close_u,
         max(CASE WHEN f.month = 12 THEN l.closing_value END) AS inventory_close_p,
         sum(l.closing_units) AS scu, sum(l.closing_value) AS scv,
         sum(CASE WHEN f.month <= s.d THEN l.closing_units END) AS ecu,
         sum(CASE WHEN f.month <= s.d THEN l.closing_value END) AS ecv,
         s.d
  FROM (SELECT *, CASE WHEN year < 2024 THEN 12 WHEN year = 2024 THEN 6 ELSE 0 END AS d FROM gsales) s
  JOIN gflow f USING (enterprise, catalog, family_id, subfamily_id, year)
  JOIN gsaleflow sf USING (enterprise, catalog, family_id, subfamily_id, year, month)
  JOIN gledger l USING (enterprise, catalog, family_id, subfamily_id, year, month)
  GROUP BY s.enterprise, s.catalog, s.family_id, s.subfamily_id, s.year, s.total_amount, s.profit,
           s.units_exact, s.d
)
