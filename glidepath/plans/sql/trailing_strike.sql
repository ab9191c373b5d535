-- uses: signals_base
SELECT market, trade_date, close, peak, strike FROM sig
