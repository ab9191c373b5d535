-- uses: day_scenarios_base signals_base positions_base
SELECT * FROM (
    SELECT strftime(trade_date, '%Y%m%d') AS dt, profile AS mp_type, split_part(code, '|', 1) AS code, name AS kn,
        asset_ret AS rtn_d, weight AS wei_d
    FROM pos
    WHERE split_part(market, '|', 3) = 'cutoff' AND trade_date = strptime(split_part(market, '|', 2), '%Y%m%d')::DATE
) ANTI JOIN model_portfolio USING (dt, mp_type, code)
