-- Orders linked through pays with equal non-empty tx_id, as connected components.
WITH RECURSIVE links AS (
  SELECT DISTINCT order_id, tx_id FROM order_events WHERE event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> ''
), shared AS (
  SELECT l.order_id, l.tx_id FROM links l
  JOIN (SELECT tx_id FROM links GROUP BY tx_id HAVING count(*) >= 2) s ON l.tx_id = s.tx_id
), edges AS (
  SELECT DISTINCT a.order_id AS a, b.order_id AS b FROM shared a JOIN shared b ON a.tx_id = b.tx_id
), reach(a, b) AS (
  SELECT a, b FROM edges
  UNION
  SELECT r.a, e.b FROM reach r JOIN edges e ON r.b = e.a
), comp AS (SELECT a AS order_id, min(b) AS group_id FROM reach GROUP BY a)
SELECT order_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM comp
