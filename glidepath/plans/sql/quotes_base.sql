-- Usable, mapped quotes of both feeds and the latest quote per instrument (DuckDB).
WITH q AS (
    SELECT m.market, 'index' AS feed, m.index_code AS code,
        try_strptime(substr(t.rms_dtm, 1, 14), '%Y%m%d%H%M%S') AS quote_ts, t.seq,
        NULL::VARCHAR AS name, NULL::DOUBLE AS open, NULL::DOUBLE AS high, NULL::DOUBLE AS low, t.cur_p AS close
    FROM index_ticks t JOIN markets m ON m.feed_code = t.feed_code
    UNION ALL
    SELECT u.market, 'asset' AS feed, u.code,
        try_strptime(substr(t.rms_dtm, 1, 14), '%Y%m%d%H%M%S') AS quote_ts, t.seq,
        u.label AS name, t.open_p, t.high_p, t.low_p, t.cur_p
    FROM asset_ticks t JOIN fund_universe u ON u.isin = t.isin
),
usable AS (
    SELECT * FROM q WHERE quote_ts IS NOT NULL AND close IS NOT NULL AND NOT (close::VARCHAR IN ('nan', '-nan')) AND close > 0
),
latest AS (
    SELECT market, feed, code, arg_max(struct_pack(quote_ts, seq, name, open, high, low, close), (quote_ts, seq)) AS b
    FROM usable GROUP BY market, feed, code
),
snap AS (
    SELECT market, feed, code, b.quote_ts AS quote_ts, b.seq AS seq, b.name AS name, b.open AS open, b.high AS high,
        b.low AS low, b.close AS close,
        max(b.quote_ts) OVER (PARTITION BY market, feed)::DATE AS trade_date
    FROM latest
)
