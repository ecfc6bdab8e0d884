-- Live open holding versions, exact repeats once.
select distinct book_id, instrument_id, quantity, avg_cost, currency, custodian, effective_from,
       strftime(effective_to, '%Y-%m-%d %H:%M:%S.%f') as effective_to, deleted_flg
from holding_history where effective_to = timestamp '9999-12-31 00:00:00' and deleted_flg = 'N'
