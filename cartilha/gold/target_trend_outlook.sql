-- uses: yearly_rate_change
WITH lines AS (
    SELECT id_municipio, max(ano) AS last_ano, arg_max(rate, ano) AS last_rate,
        regr_slope(rate, ano) AS slope, regr_intercept(rate, ano) AS intercept
    FROM yearly_rate_change WHERE rede = 0 GROUP BY ALL HAVING count(*) >= 3
), final_targets AS (
    SELECT id_municipio, max(ano) AS target_ano, arg_max(meta, ano) AS meta
    FROM meta_municipio WHERE meta BETWEEN 0 AND 1 AND ano <= 2100 GROUP BY ALL
)
SELECT id_municipio, last_ano, last_rate, target_ano::INTEGER AS target_ano, meta,
    round(least(greatest(intercept + slope * target_ano, 0), 1), 10) AS projected_rate,
    round(projected_rate - meta, 10) AS gap,
    round((meta - last_rate) / (target_ano - last_ano), 10) AS required_yearly_gain, gap >= 0 AS on_track
FROM lines JOIN final_targets USING (id_municipio) WHERE final_targets.target_ano > last_ano
