SELECT threshold, period, count(*) FILTER (price <= threshold) AS just_below,
       count(*) FILTER (price > threshold) AS just_above, just_below / nullif(just_above, 0) AS bunching_ratio
FROM sales
JOIN unnest([125000, 250000, 500000, 925000, 1500000]) AS thresholds(threshold)
    ON price BETWEEN threshold * 0.95 AND threshold * 1.05
GROUP BY threshold, period
