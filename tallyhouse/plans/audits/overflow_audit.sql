SELECT *, CAST(((sales + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648 AS INTEGER) AS wrapped_sales
FROM report_totals WHERE sales NOT BETWEEN -2147483648 AND 2147483647
