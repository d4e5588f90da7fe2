SELECT period, median(price) AS national_median_price, count(*) AS sale_count FROM sales GROUP BY ALL
