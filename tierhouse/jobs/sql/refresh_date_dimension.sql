-- Every day of the years in which postings have value.
WITH days AS (
    SELECT unnest(generate_series(
        make_date(year(min(value_date)), 1, 1), make_date(year(max(value_date)), 12, 31),
        INTERVAL 1 DAY))::DATE AS d
    FROM posting_extracts
)
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS calendar_date, year(d)::INT AS year_no,
    quarter(d)::INT AS quarter_no, month(d)::INT AS month_no, day(d)::INT AS day_no,
    (isodow(d) - 1)::INT AS weekday_no
FROM days
