-- Live holding versions whose key pair left the slice, closed one second before the batch.
with h as (select distinct * from holding_history),
o as (select * from h where effective_to = timestamp '9999-12-31 00:00:00'),
oc as (select book_id, instrument_id from o group by book_id, instrument_id having count(*) = 1)
select book_id, instrument_id, quantity, avg_cost, currency, custodian, effective_from,
       '2026-07-01 23:59:59.000000' as effective_to, deleted_flg
from o where deleted_flg = 'N'
  and exists (select 1 from oc where oc.book_id = o.book_id and oc.instrument_id = o.instrument_id)
  and not exists (select 1 from holding_keys k where k.book_id = o.book_id and k.instrument_id = o.instrument_id)
