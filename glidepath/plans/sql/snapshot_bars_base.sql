-- Stored bars (raw_index_bars, raw_asset_bars) extended by the newest usable quote of each series as a
-- provisional bar (DuckDB). Shadows index_bars and asset_bars for the preludes that follow; history
-- wins on its own dates.
WITH qx AS (
    SELECT m.market, 'index' AS feed, m.index_code AS code,
        try_strptime(substr(t.rms_dtm, 1, 14), '%Y%m%d%H%M%S') AS quote_ts, t.seq, t.cur_p AS close
    FROM index_ticks t JOIN markets m ON m.feed_code = t.feed_code
    UNION ALL
    SELECT u.market, 'asset', u.code, try_strptime(substr(t.rms_dtm, 1, 14), '%Y%m%d%H%M%S'), t.seq, t.cur_p
    FROM asset_ticks t JOIN fund_universe u ON u.isin = t.isin
),
qx_usable AS (
    SELECT * FROM qx
    WHERE quote_ts IS NOT NULL AND close IS NOT NULL AND close > 0 AND NOT (close::VARCHAR IN ('nan', '-nan'))
),
qx_latest AS (
    SELECT market, feed, code, arg_max(struct_pack(quote_ts, seq, close), (quote_ts, seq)) AS b
    FROM qx_usable GROUP BY market, feed, code
),
qx_snap AS (
    SELECT market, feed, code, b.close AS close,
        strftime(max(b.quote_ts) OVER (PARTITION BY market, feed), '%Y%m%d') AS td
    FROM qx_latest
),
index_bars AS (
    SELECT td, scode, open_p, high_p, low_p, close_p FROM raw_index_bars
    UNION ALL
    SELECT s.td, s.code, NULL, NULL, NULL, s.close
    FROM qx_snap s
    WHERE s.feed = 'index'
        AND NOT EXISTS (SELECT 1 FROM raw_index_bars h WHERE h.scode = s.code AND h.td = s.td)
),
asset_bars AS (
    SELECT td, code, open_p, high_p, low_p, close_ap FROM raw_asset_bars
    UNION ALL
    SELECT s.td, substr(s.code, 2), NULL, NULL, NULL, s.close
    FROM qx_snap s
    WHERE s.feed = 'asset'
        AND NOT EXISTS (SELECT 1 FROM raw_asset_bars h WHERE 'A' || h.code = s.code AND h.td = s.td)
)
