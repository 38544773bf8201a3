SELECT freguesia_join_key, count(*) AS num_ecopontos_cml,
    coalesce(sum(capacidade_litros), 0)::BIGINT AS capacidade_total_litros
FROM silver_council_points
GROUP BY ALL
