-- Every delivered message unchanged, with its UTC publish date.
SELECT message_id, publish_time, delivery_attempt, payload, CAST(timezone('UTC', publish_time) AS DATE) AS publish_date
FROM bus_messages
