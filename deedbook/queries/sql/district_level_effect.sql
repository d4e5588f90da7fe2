WITH tiers AS (
    SELECT hk_concentration, count(*) AS n, avg(growth) AS m, var_samp(growth) / count(*) AS v
    FROM (SELECT *, ln(1 + price_uplift_pct / 100) AS growth FROM district_uplifts WHERE fewest_sales >= 5)
    GROUP BY ALL
    HAVING n >= 2
)
SELECT a.hk_concentration, a.n AS district_count, b.n AS control_count, a.m - b.m AS effect,
       sqrt(a.v + b.v) AS std_error, (exp(effect) - 1) * 100 AS effect_pct
FROM tiers AS a JOIN tiers AS b ON a.hk_concentration <> 'none' AND b.hk_concentration = 'none'
