-- Diagnosed TRY orders in each default period; an empty period has one row of nulls.
SELECT * FROM default_periods
LEFT JOIN try_order_diagnosis ON first_local_date BETWEEN d_start AND d_end
