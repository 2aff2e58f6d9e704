WITH offsets AS (
    SELECT *, epoch_us(placed_at) + CAST(prep_time_minutes AS HUGEINT) * 60000000 AS pickup_us,
           pickup_us + CAST(delivery_time_minutes AS HUGEINT) * 60000000 AS door_us,
           epoch_us(TIMESTAMP '0001-01-01') AS earliest,
           epoch_us(TIMESTAMP '9999-12-31 23:59:59.999999') AS latest
    FROM @timed_orders
),
derived AS (
    SELECT *,
           make_timestamp(CAST(CASE WHEN pickup_us BETWEEN earliest AND latest
                                    THEN pickup_us END AS BIGINT)) AS pickup,
           make_timestamp(CAST(CASE WHEN door_us BETWEEN earliest AND latest
                                    THEN door_us END AS BIGINT)) AS door
    FROM offsets
)
SELECT order_id, order_timestamp,
       replace(strftime(pickup, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS pickup_timestamp,
       replace(strftime(door, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS delivery_timestamp,
       coalesce(pickup = picked_up_at AND door = delivered_at, false) AS times_match
FROM derived
