SELECT id_municipio, ano AS census_ano, count(*) AS schools,
    coalesce(sum(matriculas) FILTER (matriculas >= 0), 0)::BIGINT AS pupils,
    sum(matriculas) FILTER (staffed) / sum(docentes) FILTER (staffed) AS pupils_per_teacher,
    avg(tem_biblioteca::INTEGER) AS library_share, avg(tem_internet::INTEGER) AS internet_share
FROM (SELECT DISTINCT *, matriculas > 0 AND docentes > 0 AS staffed FROM censo_escolar)
WHERE id_municipio IS NOT NULL GROUP BY ALL
