-- uses: signals_base
SELECT market, trade_date, drifted AS before, held AS after, held - drifted AS trade FROM sig WHERE signal = 1
