SELECT lag_months, count(*) AS sale_count, count(*) / sum(count(*)) OVER () AS share,
       sum(count(*)) OVER (ORDER BY lag_months) / sum(count(*)) OVER () AS cumulative_share
FROM new_sale_lags
GROUP BY lag_months
