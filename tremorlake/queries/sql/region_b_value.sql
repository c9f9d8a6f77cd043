WITH events AS (
  SELECT country, region, floor(mag * 10 + 0.5) / 10 AS rounded FROM measured_facts WHERE mag BETWEEN -5 AND 10
), commonest AS (
  SELECT country, region, rounded AS completeness_mag FROM events GROUP BY country, region, rounded
  QUALIFY row_number() OVER (PARTITION BY country, region ORDER BY count(*) DESC, rounded) = 1
)
SELECT country, region, count(*) AS earthquakes_count, completeness_mag,
       count(*) FILTER (rounded >= completeness_mag) AS complete_count,
       CASE WHEN complete_count >= 20
            THEN log10(exp(1)) / (avg(rounded) FILTER (rounded >= completeness_mag) - completeness_mag + 0.05)
       END AS b_value
FROM events JOIN commonest USING (country, region) GROUP BY country, region, completeness_mag
