-- uses: gold_municipality_indicator
-- omits: run_id, data_version
SELECT 'baseline_alfabetizacao' AS run_name, count(*) AS n_registros, count(rate) AS n_labelled,
    avg(rate) AS baseline_rate,
    stddev_pop(rate) AS baseline_rmse, avg(abs(rate - mean)) AS baseline_mae
FROM (SELECT taxa_alfabetizacao_media AS rate, avg(rate) OVER () AS mean FROM gold_municipality_indicator)
