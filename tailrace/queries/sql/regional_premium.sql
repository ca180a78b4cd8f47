SELECT
    region,
    count(*) AS nodes,
    avg(premium_vs_ota) AS avg_premium,
    min(premium_vs_ota) AS min_premium,
    max(premium_vs_ota) AS max_premium,
    (rank() OVER (ORDER BY avg(premium_vs_ota) DESC))::INTEGER AS premium_rank
FROM node_premium
GROUP BY region
