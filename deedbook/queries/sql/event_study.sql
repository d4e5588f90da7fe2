WITH cells AS (
    SELECT hk_concentration, year || '-Q' || quarter(transfer_date) AS quarter,
           count(*) AS n, avg(ln(price)) AS m, var_samp(ln(price)) / count(*) AS v
    FROM sales
    GROUP BY 1, 2
    HAVING n >= 2
)
SELECT a.hk_concentration, a.quarter, a.n + b.n + c.n + d.n AS sale_count, a.m - b.m - c.m + d.m AS effect,
       sqrt(a.v + b.v + c.v + d.v) AS std_error, (exp(effect) - 1) * 100 AS effect_pct
FROM cells AS a
JOIN cells AS b ON b.hk_concentration = a.hk_concentration AND b.quarter = '2020-Q2'
JOIN cells AS c ON c.hk_concentration = 'none' AND c.quarter = a.quarter
JOIN cells AS d ON d.hk_concentration = 'none' AND d.quarter = '2020-Q2'
WHERE a.hk_concentration <> 'none' AND a.quarter <> '2020-Q2'
