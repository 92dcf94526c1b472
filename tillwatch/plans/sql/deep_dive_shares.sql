-- For each diagnosed order and deep-dive rate: whether it is in the denominator and the numerator.
SELECT first_local_date,
    unnest([
        {measure: 'SPL_AO_Rate_Pct', tried: ao_attempt, hit: ao_success},
        {measure: 'SPL_Combined_Auth_Rate_Pct', tried: ao_attempt, hit: ao_success OR am_success},
        {measure: 'SPL_Shipping_Success_Pct', tried: ship_attempt, hit: shipping = 'paid'},
        {measure: 'SPL_Shipping_Fraud_Fail_Pct', tried: ship_attempt, hit: shipping = 'fraud'},
        {measure: 'SPL_Shipping_Payment_Fail_Pct', tried: ship_attempt, hit: shipping = 'declined'},
        {measure: 'PP_Auth_Rate_Pct', tried: pp_auth_attempt, hit: pp_auth_success},
        {measure: 'PP_Shipping_Success_Pct', tried: pp_ship_attempt, hit: pp_ship_success}
    ], recursive := true)
FROM (
    SELECT *,
        if(ship_attempt, if(ship_success, 'paid', if(ship_fraud, 'fraud', 'declined')), NULL)
            AS shipping
    FROM try_order_diagnosis
)
