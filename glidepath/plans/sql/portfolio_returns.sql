-- uses: signals_base positions_base
SELECT market, profile, trade_date, portfolio_ret FROM perf
