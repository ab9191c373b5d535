-- uses: signals_base positions_base
SELECT DISTINCT market, profile, trade_date, exposure, benchmark_growth FROM pos
