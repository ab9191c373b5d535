-- uses: signals_base
SELECT market, trade_date, target, drifted, signal FROM sig
