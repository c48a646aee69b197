-- uses: accepted_messages, yearly_rate_change
SELECT message_id, e.ano, e.id_municipio, e.rede, taxa_alfabetizacao, count(*) AS history_years,
    avg(rate) AS history_mean, greatest(stddev_samp(rate), 0.01) AS history_spread,
    round((taxa_alfabetizacao - history_mean) / history_spread, 8) AS z_score
FROM accepted_messages e JOIN yearly_rate_change h
    ON h.id_municipio = e.id_municipio AND h.rede = e.rede AND h.ano < e.ano
GROUP BY message_id, e.ano, e.id_municipio, e.rede, taxa_alfabetizacao
HAVING history_years >= 3 AND abs(z_score) > 3
