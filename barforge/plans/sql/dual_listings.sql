SELECT company_name, list_sort(list(DISTINCT symbol)) AS symbols, count(DISTINCT symbol) AS n
FROM dim_stock GROUP BY company_name HAVING count(DISTINCT symbol) >= 2
