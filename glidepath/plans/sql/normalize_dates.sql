-- uses: 
SELECT source, text, try_strptime(substr(text, 1, 8), '%Y%m%d')::DATE AS trade_date, CASE WHEN source = 'quote' AND length(text) >= 14 THEN try_strptime(substr(text, 1, 14), '%Y%m%d%H%M%S') END AS quote_ts, strftime(try_strptime(substr(text, 1, 8), '%Y%m%d')::DATE, '%Y%m%d') AS dt FROM (SELECT DISTINCT 'bar' AS source, td AS text FROM asset_bars WHERE td IS NOT NULL UNION SELECT DISTINCT 'quote', rms_dtm FROM asset_ticks WHERE rms_dtm IS NOT NULL)
