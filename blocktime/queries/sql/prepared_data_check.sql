WITH samples AS (
    SELECT data_split, is_delayed, list_value(*COLUMNS('^feature_')) AS features FROM prepared_samples
), counted AS (
    SELECT *, len([x FOR x IN features IF x IS NULL OR isnan(x)]) AS missing FROM samples
), sides AS (
    SELECT data_split, count(*) AS row_count, sum(missing)::BIGINT AS missing_cells,
           count(*) FILTER (missing > 0) AS incomplete_rows,
           count(*) FILTER (is_delayed = 0) AS zeros, count(*) FILTER (is_delayed = 1) AS ones
    FROM counted
    GROUP BY data_split
)
SELECT data_split, row_count, missing_cells, incomplete_rows, row_count - zeros - ones AS bad_labels,
       ones / nullif(zeros + ones, 0) AS positive_rate,
       (zeros + ones) / nullif(2 * zeros, 0) AS weight_0,
       (zeros + ones) / nullif(2 * ones, 0) AS weight_1,
       CASE WHEN bool_or(missing_cells > 0 OR row_count > zeros + ones) OVER () THEN 'nan_safe_boosting'
            ELSE 'decision_tree' END AS model_route
FROM sides
