-- Each quote day's cut-off and close snapshots as separate scenarios (DuckDB). Every scenario gets
-- its own copy of history, extended by its snapshot where history lacks the series and date, under
-- keys of its own (market|yyyyMMdd|snapshot), so the preludes that follow run each scenario alone.
-- Cut-off: quotes of the day before 11:32 that arrived by 11:42; close: all quotes of the day.
WITH raw_index_bars AS (SELECT * FROM index_bars),
raw_asset_bars AS (SELECT * FROM asset_bars),
raw_markets AS (SELECT * FROM markets),
raw_fund_universe AS (SELECT * FROM fund_universe),
tq AS (
    SELECT m.market, 'index' AS feed, m.index_code AS code,
        try_strptime(substr(t.rms_dtm, 1, 14), '%Y%m%d%H%M%S') AS quote_ts, t.seq, t.cur_p AS close, t.recv_ts
    FROM index_ticks t JOIN raw_markets m ON m.feed_code = t.feed_code
    UNION ALL
    SELECT u.market, 'asset', u.code, try_strptime(substr(t.rms_dtm, 1, 14), '%Y%m%d%H%M%S'), t.seq, t.cur_p, t.recv_ts
    FROM asset_ticks t JOIN raw_fund_universe u ON u.isin = t.isin
),
tq_usable AS (
    SELECT * FROM tq
    WHERE quote_ts IS NOT NULL AND close IS NOT NULL AND close > 0 AND NOT (close::VARCHAR IN ('nan', '-nan'))
),
day_snap AS (
    SELECT quote_ts::DATE AS quote_day, market, feed, code,
        arg_max(close, (quote_ts, seq)) FILTER (
            WHERE quote_ts < quote_ts::DATE + INTERVAL 692 MINUTE
                AND recv_ts <= quote_ts::DATE + INTERVAL 702 MINUTE
        ) AS cut_close,
        arg_max(close, (quote_ts, seq)) AS day_close
    FROM tq_usable
    GROUP BY quote_ts::DATE, market, feed, code
),
scen_snap AS (
    SELECT quote_day, 'cutoff' AS snapshot, market, feed, code, cut_close AS close FROM day_snap WHERE cut_close IS NOT NULL
    UNION ALL
    SELECT quote_day, 'close', market, feed, code, day_close FROM day_snap
),
scen AS (SELECT DISTINCT quote_day, snapshot, '|' || strftime(quote_day, '%Y%m%d') || '|' || snapshot AS k FROM scen_snap),
markets AS (
    SELECT m.market || s.k AS market, m.index_code || s.k AS index_code FROM raw_markets m CROSS JOIN scen s
),
fund_universe AS (
    SELECT u.market || s.k AS market, u.code || s.k AS code, u.label, u.sleeve, u.isin
    FROM raw_fund_universe u CROSS JOIN scen s
),
index_bars AS (
    SELECT b.td, b.scode || s.k AS scode, b.close_p FROM raw_index_bars b CROSS JOIN scen s
    UNION ALL
    SELECT strftime(x.quote_day, '%Y%m%d'), x.code || '|' || strftime(x.quote_day, '%Y%m%d') || '|' || x.snapshot, x.close
    FROM scen_snap x
    WHERE x.feed = 'index' AND NOT EXISTS (
        SELECT 1 FROM raw_index_bars h WHERE h.scode = x.code AND try_strptime(h.td, '%Y%m%d')::DATE = x.quote_day
    )
),
asset_bars AS (
    SELECT a.td, a.code || s.k AS code, a.close_ap FROM raw_asset_bars a CROSS JOIN scen s
    UNION ALL
    SELECT strftime(x.quote_day, '%Y%m%d'), substr(x.code, 2) || '|' || strftime(x.quote_day, '%Y%m%d') || '|' || x.snapshot,
        x.close
    FROM scen_snap x
    WHERE x.feed = 'asset' AND NOT EXISTS (
        SELECT 1 FROM raw_asset_bars h WHERE 'A' || h.code = x.code AND try_strptime(h.td, '%Y%m%d')::DATE = x.quote_day
    )
)
