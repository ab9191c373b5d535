-- uses: signals_base
SELECT market, trade_date, target, seed, drifted FROM sig
