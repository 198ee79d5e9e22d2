-- Schedules per delivery date of the reloaded copy.
SELECT delivery_date, count(*) AS rows FROM schedules GROUP BY 1
