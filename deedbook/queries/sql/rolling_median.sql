SELECT m.postcode_district, m.year_month, median(price) AS rolling_median_price, count(*) AS rolling_sale_count,
       count(DISTINCT s.year_month)::INTEGER AS active_months
FROM (SELECT postcode_district, year_month, min(transfer_date) AS day FROM sales GROUP BY ALL) AS m
JOIN sales AS s
    ON s.postcode_district = m.postcode_district AND date_diff('month', s.transfer_date, m.day) BETWEEN 0 AND 11
GROUP BY ALL
