-- uses: signals_base positions_base
SELECT market, profile, max(trade_date) AS trade_date, arg_max(exposure, trade_date) AS exposure FROM perf GROUP BY market, profile
