-- uses: signals_base positions_base
SELECT market, trade_date, code, close FROM dense
