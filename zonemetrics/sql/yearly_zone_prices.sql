-- Median price per m2 per district and year with the change from the previous year present.
WITH clean AS (
{clean_sales}
), med AS (
    SELECT arrondissement, annee, count(*) AS nb_transactions, median(prix_m2) AS m
    FROM clean GROUP BY ALL
)
SELECT arrondissement, annee, nb_transactions,
       round_even(m * 100, 0) / 100 AS prix_m2_median,
       round_even((m / lag(m) OVER (PARTITION BY arrondissement ORDER BY annee) - 1) * 100 * 100, 0) / 100 AS variation_pct
FROM med
