-- uses: signals_base positions_base
SELECT market, profile, trade_date, growth FROM perf
