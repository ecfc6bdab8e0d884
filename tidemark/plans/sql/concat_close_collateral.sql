-- Live holdings closed by the key-text match although their pair is still in the slice.
select book_id, instrument_id, quantity, avg_cost, currency, custodian, effective_from,
       '2026-07-01 23:59:59.000000' as effective_to, deleted_flg
from holding_history h
where effective_to = timestamp '9999-12-31 00:00:00' and deleted_flg = 'N'
  and concat(h.book_id, h.instrument_id) not in (select concat(k.book_id, k.instrument_id) from holding_keys k)
  and exists (select 1 from holding_keys k where k.book_id = h.book_id and k.instrument_id = h.instrument_id)
