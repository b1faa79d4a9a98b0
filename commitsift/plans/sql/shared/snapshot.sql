-- Repository metadata with UTC wall-clock times and each row's 15-day creation window.
SELECT
    * REPLACE (
        make_timestamp(epoch_us(pushed_at)) AS pushed_at,
        make_timestamp(epoch_us(created_at)) AS created_at,
        make_timestamp(epoch_us(fetched_at)) AS fetched_at
    ),
    make_timestamp(epoch_us(created_at))::DATE AS created_day,
    CASE WHEN created_day BETWEEN DATE '2010-01-01' AND DATE '2023-09-19'
        THEN created_day - ((created_day - DATE '2010-01-01') % 15)::INTEGER
    END AS window_start
FROM repos
