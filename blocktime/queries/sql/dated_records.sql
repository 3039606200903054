-- Raw records with their date, if it is exactly a valid yyyy-MM-dd.
SELECT *, CASE WHEN regexp_full_match(fl_date, '\d{4}-\d\d-\d\d') AND fl_date >= '0001' THEN try_cast(fl_date AS DATE) END AS flight_date
FROM flight_records
