-- uses:
SELECT DISTINCT t.seq, t.rms_dtm, m.market, m.index_code AS code, n.kn AS name, NULL::DOUBLE AS open, NULL::DOUBLE AS high, NULL::DOUBLE AS low, t.cur_p AS close FROM index_ticks t JOIN markets m ON m.feed_code = t.feed_code LEFT JOIN index_names n ON n.scode = m.index_code
