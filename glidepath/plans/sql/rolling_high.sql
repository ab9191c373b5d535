-- uses:
SELECT scode, trade_date, close, CASE WHEN count(close) OVER w = 250 THEN max(close) OVER w END AS peak FROM (SELECT DISTINCT scode, try_strptime(td, '%Y%m%d')::DATE AS trade_date, CASE WHEN (close_p::VARCHAR IN ('nan', '-nan')) OR close_p <= 0 THEN NULL ELSE close_p END AS close FROM index_bars WHERE scode IS NOT NULL AND try_strptime(td, '%Y%m%d') IS NOT NULL) WINDOW w AS (PARTITION BY scode ORDER BY trade_date ROWS BETWEEN 249 PRECEDING AND CURRENT ROW)
