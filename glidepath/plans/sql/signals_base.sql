-- Index signal chain over raw index_bars and markets (DuckDB).
WITH bars AS (
    SELECT DISTINCT
        m.market,
        try_strptime(b.td, '%Y%m%d')::DATE AS trade_date,
        CASE WHEN (b.close_p::VARCHAR IN ('nan', '-nan')) OR b.close_p <= 0 THEN NULL ELSE b.close_p END AS close
    FROM index_bars b
    JOIN markets m ON m.index_code = b.scode
    WHERE b.scode IS NOT NULL AND try_strptime(b.td, '%Y%m%d') IS NOT NULL
),
s1 AS (
    SELECT *,
        last_value(close IGNORE NULLS) OVER w_run AS filled,
        CASE WHEN count(close) OVER w_n = 250 THEN max(close) OVER w_n END AS peak
    FROM bars
    WINDOW
        w_run AS (PARTITION BY market ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
        w_n AS (PARTITION BY market ORDER BY trade_date ROWS BETWEEN 249 PRECEDING AND CURRENT ROW)
),
s2 AS (
    SELECT *,
        coalesce(filled / lag(filled) OVER (PARTITION BY market ORDER BY trade_date) - 1e0, 0e0) AS index_ret,
        CASE WHEN close IS NOT NULL THEN greatest(coalesce(peak, close), close) * 1.2e0 END AS strike
    FROM s1
),
s3 AS (
    SELECT *, (ln(close / strike) + 0.15e0 * 0.15e0 / 2e0 * 5e0) / (0.15e0 * sqrt(5e0)) AS d1 FROM s2
),
s4 AS (
    SELECT *,
        CASE
            WHEN abs(d1) > 37e0 THEN 0e0
            WHEN abs(d1) < 7.07106781186547e0 THEN
                exp(-(abs(d1) * abs(d1)) / 2e0)
                * ((((((0.0352624965998911e0 * abs(d1) + 0.700383064443688e0) * abs(d1) + 6.37396220353165e0) * abs(d1)
                    + 33.912866078383e0) * abs(d1) + 112.079291497871e0) * abs(d1) + 221.213596169931e0) * abs(d1)
                    + 220.206867912376e0)
                / (((((((0.0883883476483184e0 * abs(d1) + 1.75566716318264e0) * abs(d1) + 16.064177579207e0) * abs(d1)
                    + 86.7807322029461e0) * abs(d1) + 296.564248779674e0) * abs(d1) + 637.333633378831e0) * abs(d1)
                    + 793.826512519948e0) * abs(d1) + 440.413735824752e0)
            ELSE exp(-(abs(d1) * abs(d1)) / 2e0)
                / (abs(d1) + 1e0 / (abs(d1) + 2e0 / (abs(d1) + 3e0 / (abs(d1) + 4e0 / (abs(d1) + 0.65e0)))))
                / sqrt(2e0 * pi())
        END AS tail
    FROM s3
),
s5 AS (
    SELECT *, 1e0 - CASE WHEN d1 > 0 THEN 1e0 - tail ELSE tail END AS target FROM s4
),
s6 AS (
    SELECT *, CASE WHEN target > 0.01e0 THEN target ELSE 0e0 END AS seed FROM s5
),
s7 AS (
    SELECT *,
        coalesce(lag(seed) OVER (PARTITION BY market ORDER BY trade_date) * (1e0 + index_ret), 0e0) AS drifted,
        product(1e0 + index_ret) OVER (
            PARTITION BY market ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
        ) AS benchmark_growth
    FROM s6
),
s8 AS (
    SELECT *, CASE WHEN abs(target - drifted) > 0.01e0 THEN 1 ELSE 0 END AS signal FROM s7
),
sig AS (
    SELECT *, CASE WHEN signal = 1 THEN target ELSE drifted END AS held FROM s8
)
