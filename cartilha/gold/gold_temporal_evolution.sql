-- uses: yearly_rate_change
SELECT id_municipio, rede, count(*) AS years, min(ano) AS first_ano, max(ano) AS last_ano,
    arg_min(rate, ano) AS first_rate, arg_max(rate, ano) AS last_rate, avg(rate) AS mean_rate,
    round(last_rate - first_rate, 10) AS total_change,
    CASE WHEN count(*) > 1 THEN round(regr_slope(rate, ano), 10) END AS slope,
    CASE sign(slope) WHEN 1 THEN 'rising' WHEN -1 THEN 'falling' WHEN 0 THEN 'flat' END AS trend
FROM yearly_rate_change GROUP BY id_municipio, rede
