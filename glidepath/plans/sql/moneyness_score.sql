-- uses: signals_base
SELECT market, trade_date, strike, d1 FROM sig
