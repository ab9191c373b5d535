-- uses: 
SELECT DISTINCT try_strptime(b.td, '%Y%m%d')::DATE AS trade_date, b.scode AS code, n.kn AS name, b.open_p AS open, b.high_p AS high, b.low_p AS low, b.close_p AS close FROM index_bars b JOIN index_names n ON n.scode = b.scode WHERE b.td > '20230821' AND b.scode = (SELECT arg_min(index_code, market) FROM markets)
