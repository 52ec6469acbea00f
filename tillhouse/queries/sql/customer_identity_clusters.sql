WITH RECURSIVE uses AS (
    SELECT DISTINCT @text(customer_id) AS id,
           translate(trim(if(contains(email, '@'), email, NULL), ' '),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM (
        SELECT customer_id, email FROM raw_customers
        UNION ALL SELECT customer_id, email FROM customer_snapshots
        UNION ALL SELECT customer_id, email FROM prior_dim_customer
    )
    WHERE id IS NOT NULL
), spokes AS (
    SELECT id, min(id) OVER (PARTITION BY address) AS hub FROM uses WHERE address IS NOT NULL
), links AS (
    SELECT id, hub AS other FROM spokes UNION SELECT hub, id FROM spokes
), reached (id, origin) AS (
    SELECT id, id FROM uses WHERE id NOT IN (SELECT id FROM links WHERE other < id)
    UNION
    SELECT other, origin FROM reached JOIN links USING (id) WHERE origin < other
)
SELECT id AS customer_id, min(origin) AS cluster_id,
       count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY id
