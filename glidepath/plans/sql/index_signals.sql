-- uses: signals_base
SELECT market, trade_date, close, index_ret, peak, strike, d1, target, drifted, signal, held, benchmark_growth FROM sig
