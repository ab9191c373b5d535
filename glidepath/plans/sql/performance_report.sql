-- uses: signals_base positions_base
, parts AS (
    SELECT *, unnest([strftime(trade_date, '%Y'), 'all']) AS period FROM perf
),
grown AS (
    SELECT *, product(1e0 + portfolio_ret) OVER w AS g
    FROM parts WINDOW w AS (PARTITION BY market, profile, period ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
fallen AS (
    SELECT *, 1e0 - g / greatest(1e0, max(g) OVER w) AS loss
    FROM grown WINDOW w AS (PARTITION BY market, profile, period ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
bench AS (
    SELECT market, period, product(1e0 + index_ret) - 1e0 AS benchmark_ret
    FROM (SELECT market, index_ret, unnest([strftime(trade_date, '%Y'), 'all']) AS period FROM sig) GROUP BY ALL
)
SELECT market, profile, period, count(*) AS dates, product(1e0 + portfolio_ret) - 1e0 AS ret, any_value(benchmark_ret) AS benchmark_ret,
    stddev_samp(portfolio_ret) AS volatility, max(loss) AS max_drawdown, avg(exposure) AS mean_exposure
FROM fallen LEFT JOIN bench USING (market, period)
GROUP BY market, profile, period
