-- Every stored spelling of event_type with its volume and whether the matchers act on it.
WITH ev AS (SELECT DISTINCT ON (seq) seq, order_id, event_type FROM order_events)
SELECT event_type, count(*) AS events, count(DISTINCT order_id) AS orders,
       coalesce(event_type IN ('create', 'pay'), false) AS acts
FROM ev GROUP BY event_type
