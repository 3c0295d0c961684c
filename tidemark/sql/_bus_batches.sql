-- Batch number of every bus message: consecutive runs of 5000 in seq order.
SELECT seq, (row_number() OVER (ORDER BY seq) - 1) // 5000 AS batch FROM bus_messages
