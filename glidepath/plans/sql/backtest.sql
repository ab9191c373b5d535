-- uses: signals_base positions_base
SELECT market, profile, trade_date, exposure, portfolio_ret, growth, benchmark_growth FROM perf
