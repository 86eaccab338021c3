-- uses: fitted_lines
SELECT purpose, number, usable_sales.*, intercept + list_dot_product(slopes, [x1, x2, x3, x4]) AS output,
       exp(output) - 1 AS price
FROM fitted_lines, usable_sales
