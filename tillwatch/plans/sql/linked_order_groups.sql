WITH RECURSIVE links AS (
    SELECT DISTINCT a.order_id, b.order_id AS peer
    FROM payment_transactions a
    JOIN payment_transactions b ON a.token = b.token AND a.order_id <> b.order_id
), reach AS (
    SELECT order_id, peer FROM links
    UNION
    SELECT reach.order_id, links.peer FROM reach JOIN links ON reach.peer = links.order_id
)
SELECT order_id, min(peer) AS group_order_id, count(*) AS group_size FROM reach GROUP BY order_id
