-- uses: signals_base
SELECT market, trade_date, benchmark_growth FROM sig
