-- uses: yearly_rate_change
SELECT y.id_municipio, y.rede, y.ano, y.rate, count(*) AS history_years, avg(h.rate) AS history_mean,
    greatest(stddev_samp(h.rate), 0.01) AS history_spread,
    round((y.rate - history_mean) / history_spread, 8) AS z_score,
    abs(z_score) > 3 AS is_anomaly
FROM yearly_rate_change y JOIN yearly_rate_change h
    ON h.id_municipio = y.id_municipio AND h.rede = y.rede AND h.ano < y.ano
GROUP BY y.id_municipio, y.rede, y.ano, y.rate HAVING history_years >= 3
