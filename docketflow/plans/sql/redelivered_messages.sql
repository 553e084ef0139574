-- Message ids on more than one delivered row.
SELECT message_id, count(*) AS n_deliveries, max(delivery_attempt) AS max_attempt, min(publish_time) AS first_published
FROM bus_messages GROUP BY message_id HAVING count(*) > 1
