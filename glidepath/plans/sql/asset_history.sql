-- uses: 
SELECT DISTINCT 'A' || b.code AS code, try_strptime(b.td, '%Y%m%d')::DATE AS trade_date, n.kn AS name, b.open_p AS open, b.high_p AS high, b.low_p AS low, b.close_ap AS close FROM asset_bars b JOIN asset_names n ON n.code = b.code WHERE b.td > '20230821' AND 'A' || b.code IN (SELECT code FROM fund_universe)
