-- Clean dwelling sales: one row per kept lot (DuckDB dialect, over table `mutations`).
WITH raw AS (
    SELECT *, row_number() OVER () AS file_row FROM mutations
), parsed AS (
    SELECT
        CAST(source_year AS INTEGER) AS annee,
        id_mutation,
        file_row,
        type_local,
        CASE WHEN regexp_full_match(trim(valeur_fonciere), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN CAST(trim(valeur_fonciere) AS DOUBLE) END AS valeur,
        CASE WHEN regexp_full_match(trim(surface_reelle_bati), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN CAST(trim(surface_reelle_bati) AS DOUBLE) END AS surface_reelle_bati,
        CASE WHEN regexp_full_match(trim(code_postal), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN CAST(trim(code_postal) AS DOUBLE) END AS cp,
        CASE WHEN regexp_full_match(trim(nombre_pieces_principales), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN CAST(trim(nombre_pieces_principales) AS DOUBLE) END AS nombre_pieces_principales,
        CASE WHEN regexp_full_match(trim(date_mutation), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN TRY_CAST(trim(date_mutation) AS DATE) END AS date_mutation
    FROM raw
), located AS (
    SELECT *, CAST(cp - 75000 AS INTEGER) AS arrondissement,
           CASE WHEN surface_reelle_bati <> 0 THEN valeur / surface_reelle_bati END AS prix_m2
    FROM parsed
    WHERE type_local IN ('Appartement', 'Maison')
      AND cp BETWEEN 75001 AND 75020 AND cp = floor(cp)
), firsts AS (
    SELECT * FROM located
    QUALIFY row_number() OVER (PARTITION BY annee, id_mutation ORDER BY file_row) = 1
), medians AS (
    SELECT annee, arrondissement, median(prix_m2) AS med
    FROM firsts WHERE prix_m2 IS NOT NULL GROUP BY ALL
), filled AS (
    SELECT f.annee, f.id_mutation, f.arrondissement, coalesce(f.prix_m2, m.med) AS prix_m2,
           f.surface_reelle_bati, f.date_mutation, f.type_local, f.nombre_pieces_principales
    FROM firsts f LEFT JOIN medians m USING (annee, arrondissement)
)
SELECT * FROM filled WHERE prix_m2 BETWEEN 1000 AND 30000
