-- uses: day_scenarios_base signals_base positions_base
SELECT quote_day, m AS market, profile,
    max(exposure) FILTER (WHERE kind = 'cutoff') AS cutoff_exposure,
    max(exposure) FILTER (WHERE kind = 'close') AS close_exposure,
    max(exposure) FILTER (WHERE kind = 'close') - max(exposure) FILTER (WHERE kind = 'cutoff') AS change
FROM (
    SELECT split_part(market, '|', 1) AS m, strptime(split_part(market, '|', 2), '%Y%m%d')::DATE AS quote_day,
        split_part(market, '|', 3) AS kind, profile, trade_date, exposure
    FROM perf
)
WHERE trade_date = quote_day
GROUP BY quote_day, m, profile
