-- uses: signals_base positions_base
SELECT market, profile, trade_date, code, name, sleeve, asset_ret, weight FROM pos
