WITH RECURSIVE links AS (
    SELECT unnest([poc_a, poc_b]) AS near, unnest([poc_b, poc_a]) AS far
    FROM node_pair_tracking
    WHERE periods >= 48 AND mean_abs_diff <= 3
), reach(poc, other) AS (
    SELECT DISTINCT poc, poc FROM recent_prices
    UNION
    SELECT poc, far FROM reach JOIN links ON near = other
)
SELECT poc, min(other) AS zone_id, count(*) AS zone_nodes FROM reach GROUP BY poc
