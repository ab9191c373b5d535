-- uses: signals_base positions_base
SELECT market, code, name, period, count(*) AS dates, product(fund) - 1e0 AS fund_ret, product(index) - 1e0 AS index_ret,
    stddev_samp(fund - index) AS tracking_error
FROM (
    SELECT *, unnest([strftime(trade_date, '%Y'), 'all']) AS period
    FROM (
        SELECT fb.market, fb.code, uni.name, fb.trade_date,
            fb.close / lag(fb.close) OVER common AS fund, bars.close / lag(bars.close) OVER common AS index
        FROM fb
        JOIN uni ON uni.market = fb.market AND uni.code = fb.code AND uni.sleeve = 'equity'
        JOIN bars ON bars.market = fb.market AND bars.trade_date = fb.trade_date
        WHERE fb.close IS NOT NULL AND bars.close IS NOT NULL
        WINDOW common AS (PARTITION BY fb.market, fb.code ORDER BY fb.trade_date)
    )
    WHERE fund IS NOT NULL
)
GROUP BY market, code, name, period
