SELECT return_id, order_id, trim(reason, ' ') AS reason FROM open_returns WHERE trim(status, ' ') = 'APPROVED'
