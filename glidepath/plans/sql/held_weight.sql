-- uses: signals_base
SELECT market, trade_date, signal, held FROM sig
