-- uses: signals_base positions_base
SELECT market, profile, max(trade_date) AS trade_date, CASE WHEN arg_max(exposure, trade_date) IS NOT NULL THEN (round_even(arg_max(exposure, trade_date)::DECIMAL(38,12), 4) * 100)::DECIMAL(38,2)::VARCHAR || '%' END AS text FROM perf GROUP BY market, profile
