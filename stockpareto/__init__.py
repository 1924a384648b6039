"""Sales and inventory analytics for several companies on Spark.

Builds a warehouse from the companies' ERP extracts, ranks products and
product groups into Pareto (ABC) classes by sales and profit, keeps a monthly
stock ledger with days of inventory and return on inventory, and answers
filtered, paged reports, all as DataFrame plans.
"""
