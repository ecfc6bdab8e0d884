-- Tombstones for live holdings whose key pair is missing from the key slice.
select book_id, instrument_id, quantity, avg_cost, currency, custodian,
       timestamp '2026-07-02 00:00:00' as effective_from, '9999-12-31 00:00:00.000000' as effective_to,
       'Y' as deleted_flg
from (select distinct * from holding_history) o
where effective_to = timestamp '9999-12-31 00:00:00' and deleted_flg = 'N'
  and not exists (select 1 from holding_keys k where k.book_id = o.book_id and k.instrument_id = o.instrument_id)
