-- uses: signals_base positions_base
SELECT market, profile, trade_date, sleeve, coalesce(sum(weight * asset_ret), 0e0) AS sleeve_ret FROM pos GROUP BY ALL
