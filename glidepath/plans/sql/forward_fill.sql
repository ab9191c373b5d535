-- uses:
SELECT code, trade_date, close, last_value(close IGNORE NULLS) OVER (PARTITION BY code ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled FROM (SELECT DISTINCT code, try_strptime(td, '%Y%m%d')::DATE AS trade_date, CASE WHEN (close_ap::VARCHAR IN ('nan', '-nan')) OR close_ap <= 0 THEN NULL ELSE close_ap END AS close FROM asset_bars WHERE code IS NOT NULL AND try_strptime(td, '%Y%m%d') IS NOT NULL)
