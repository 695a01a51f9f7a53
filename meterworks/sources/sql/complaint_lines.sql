SELECT complaint_id, nullif(customer_id, '') AS customer_id, filed_on, nullif(channel, '') AS channel, rating,
       nullif(message, '') AS message
FROM complaints
