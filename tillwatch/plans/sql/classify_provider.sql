SELECT *, if(pmt_method = 'PayPal', 'PayPal', 'Gateway') AS provider,
    pmt_method = 'PayPal' AS is_paypal
FROM classify_payment_method
