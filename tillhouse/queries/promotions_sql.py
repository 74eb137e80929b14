"""DuckDB reference SQL for the promotion queries that need no distribution function or regression."""

from tillhouse.queries.inputs_sql import INPUT_CTES

# Aggregate expressions for the SELECT list of a grouped panel query.
COHORT_STATISTICS = """
    count(*) FILTER (promo = 1) AS n_promo, count(*) FILTER (promo = 0) AS n_nonpromo,
    avg(sales) FILTER (promo = 1) - avg(sales) FILTER (promo = 0) AS mean_diff,
    var_samp(sales) FILTER (promo = 1) AS v1, var_samp(sales) FILTER (promo = 0) AS v0,
    mean_diff / nullif(sqrt(v1 / n_promo + v0 / n_nonpromo), 0) AS tstat,
    mean_diff / nullif(sqrt(((n_promo - 1) * v1 + (n_nonpromo - 1) * v0) / (n_promo + n_nonpromo - 2)), 0) AS cohens_d
"""

PROMO_PANEL = f"{INPUT_CTES} SELECT * FROM panel"

COHORT_MEANS = f"""{INPUT_CTES}
SELECT cohort, avg(sales) AS avg_sales
FROM (VALUES ('promo', 1), ('non-promo', 0)) AS cohorts(cohort, promo) LEFT JOIN panel USING (promo) GROUP BY 1
"""

MONTHLY_EFFECT_SIZE = f"""{INPUT_CTES}
SELECT store_type, month, n_promo, n_nonpromo, cohens_d
FROM (
    SELECT store_type, date_trunc('month', sale_date)::DATE AS month, {COHORT_STATISTICS}
    FROM panel JOIN listed USING (store_key) GROUP BY 1, 2
)
"""
