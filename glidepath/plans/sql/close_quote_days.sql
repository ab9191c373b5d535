-- uses: quotes_base
, bars AS (
    SELECT feed, CASE feed WHEN 'index' THEN code ELSE substr(code, 2) END AS code, strftime(quote_ts, '%Y%m%d') AS td,
        arg_max(struct_pack(open, high, low, close), (quote_ts, seq)) AS b
    FROM usable GROUP BY ALL
)
SELECT feed, code, td, b.open AS open, b.high AS high, b.low AS low, b.close AS close FROM bars
WHERE (feed, code, td) NOT IN (SELECT ('index', scode, td) FROM index_bars UNION ALL SELECT ('asset', code, td) FROM asset_bars)
