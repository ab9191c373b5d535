-- uses: signals_base positions_base
SELECT DISTINCT market, profile, trade_date, sleeve, funds, weight FROM pos
