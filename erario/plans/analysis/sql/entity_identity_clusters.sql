WITH RECURSIVE units AS (SELECT sec_ejec, count(*) AS n FROM revenue_lines WHERE sec_ejec IS NOT NULL GROUP BY ALL),
signatures AS (
    SELECT DISTINCT sec_ejec, @strip(ejecutora) AS code, upper(@strip(ejecutora_nombre)) AS name FROM revenue_lines
    WHERE sec_ejec IS NOT NULL AND regexp_full_match(code, '\d+') AND name <> ''
), reachable(sec_ejec, other) AS (
    SELECT sec_ejec, sec_ejec FROM units
    UNION
    SELECT r.sec_ejec, b.sec_ejec FROM reachable r JOIN signatures a ON a.sec_ejec = r.other
    JOIN signatures b ON b.code = a.code AND b.name = a.name
), clustered AS (SELECT sec_ejec, min(other) AS cluster_id FROM reachable GROUP BY ALL)
SELECT sec_ejec, cluster_id, count(*) OVER w AS cluster_size, (sum(n) OVER w)::BIGINT AS cluster_rows
FROM clustered JOIN units USING (sec_ejec) WINDOW w AS (PARTITION BY cluster_id)
