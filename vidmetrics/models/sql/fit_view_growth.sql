WITH points AS (
    SELECT video_id, view_count, ln(view_count) AS y, ln(age_days) AS x
    FROM ${aged_rows}
    WHERE age_days BETWEEN 1 AND 28 AND view_count > 0
)
SELECT video_id, count(*)::INT AS points, covar_pop(x, y) / var_pop(x) AS growth_exponent,
       exp(avg(y) - growth_exponent * avg(x)) AS fitted_day1_views,
       exp(avg(y) + growth_exponent * (ln(90) - avg(x))) AS projected_day90_views, corr(x, y) ** 2 AS r_squared
FROM points
GROUP BY video_id
HAVING count(*) >= 5 AND count(DISTINCT view_count) > 1
