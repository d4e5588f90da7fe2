WITH cells AS (
    SELECT hk_concentration, period, count(*) AS n, avg(ln(price)) AS m, var_samp(ln(price)) / count(*) AS v
    FROM sales
    GROUP BY ALL
    HAVING n >= 2
)
SELECT a.hk_concentration, a.period, a.n + b.n + c.n + d.n AS sale_count, a.m - b.m - c.m + d.m AS effect,
       sqrt(a.v + b.v + c.v + d.v) AS std_error, (exp(effect) - 1) * 100 AS effect_pct
FROM cells AS a
JOIN cells AS b ON b.hk_concentration = a.hk_concentration AND b.period = 'P0_baseline'
JOIN cells AS c ON c.hk_concentration = 'none' AND c.period = a.period
JOIN cells AS d ON d.hk_concentration = 'none' AND d.period = 'P0_baseline'
WHERE a.hk_concentration <> 'none' AND a.period <> 'P0_baseline'
