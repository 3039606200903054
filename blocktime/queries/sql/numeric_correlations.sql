WITH numbers AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id,
           COLUMNS(* EXCLUDE (fl_date, airline, airline_dot, airline_code, origin, origin_city, dest, dest_city,
                              cancellation_code))::DOUBLE
    FROM flight_records
), cells AS (
    SELECT * FROM (UNPIVOT numbers ON COLUMNS(* EXCLUDE (row_id)) INTO NAME name VALUE x) WHERE NOT isnan(x)
), measured AS (
    SELECT a.name AS column_a, b.name AS column_b, count(*) AS n,
           CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
    FROM cells a JOIN cells b USING (row_id)
    GROUP BY ALL
), names AS (
    SELECT column_name FROM (DESCRIBE flight_records) WHERE column_type <> 'VARCHAR'
)
SELECT column_a, column_b, coalesce(n, 0) AS pair_count, correlation
FROM (SELECT a.column_name AS column_a, b.column_name AS column_b FROM names a, names b)
LEFT JOIN measured USING (column_a, column_b)
