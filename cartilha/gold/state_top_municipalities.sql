-- uses: yearly_rate_change
WITH entries AS (
    SELECT ano, sigla_uf, rede, id_municipio, nome, round(rate, 10) AS rate, unnest(['top', 'bottom']) AS side
    FROM yearly_rate_change JOIN municipio USING (id_municipio)
)
SELECT ano, sigla_uf, rede, side,
    row_number() OVER (
        PARTITION BY ano, sigla_uf, rede, side
        ORDER BY CASE side WHEN 'top' THEN rate END DESC, rate, id_municipio)::INTEGER AS position,
    id_municipio, nome, rate
FROM entries QUALIFY position <= 10
