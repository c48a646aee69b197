-- uses: silver_approved
SELECT ano, count(*) AS approved_rows, count(*) - count(m.id_municipio) AS orphan_rows,
    count(m.id_municipio) / count(*) AS integrity, integrity >= 0.98 AS integrity_ok,
    count(DISTINCT m.id_municipio) AS covered, covered / greatest(any_value(registered), 1) AS coverage,
    coverage >= 0.9 AS coverage_ok
FROM (SELECT *, (SELECT count(*) FROM municipio) AS registered FROM silver_approved) r
LEFT JOIN municipio m ON m.id_municipio = r.id_municipio
GROUP BY ano
