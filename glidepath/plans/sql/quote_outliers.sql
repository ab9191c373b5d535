-- uses: quotes_base
SELECT market, feed, code, quote_ts, seq, close, median
FROM (
    SELECT *, median(close) OVER recent AS median, count(*) OVER recent AS before
    FROM (SELECT DISTINCT ON (feed, seq) * FROM usable)
    WINDOW recent AS (
        PARTITION BY market, feed, code, quote_ts::DATE ORDER BY quote_ts, seq ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING
    )
)
WHERE before >= 10 AND abs(close / median - 1e0) > 0.01e0 + 1e-9
