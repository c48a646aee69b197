-- uses: yearly_rate_change
SELECT ano, id_municipio, total.rate AS total_rate, count(*) AS networks,
    min(part.rate) AS lowest_rate, max(part.rate) AS highest_rate,
    round(greatest(min(part.rate) - total.rate, total.rate - max(part.rate), 0), 10) AS outside_by,
    outside_by <= 0.05 AS consistent
FROM yearly_rate_change total JOIN yearly_rate_change part USING (ano, id_municipio)
WHERE total.rede = 0 AND part.rede != 0
GROUP BY ano, id_municipio, total.rate HAVING count(*) >= 2
