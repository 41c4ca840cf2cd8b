-- Per block-time day: events, late first landings (over {limit_seconds} s), worst delay, extra deliveries.
SELECT CAST(evt_block_time AS DATE) AS day,
       count(*) AS events,
       count(*) FILTER (WHERE (epoch_us(ingest_time) - epoch_us(evt_block_time)) / 1e6 > {limit_seconds}) AS late_events,
       max((epoch_us(ingest_time) - epoch_us(evt_block_time)) / 1e6) AS max_delay_seconds,
       sum(deliveries) - count(*) AS extra_deliveries
FROM first_deliveries
GROUP BY CAST(evt_block_time AS DATE)
