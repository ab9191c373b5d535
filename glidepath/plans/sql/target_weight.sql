-- uses: signals_base
SELECT market, trade_date, d1, target FROM sig
