-- Events of holding versions opened within the period, by the previous version's flag;
-- a holding is the pair (book_id, instrument_id).
with h as (select distinct * from holding_history where effective_from is not null),
e as (
  select *, lag(deleted_flg) over (partition by book_id, instrument_id order by effective_from, effective_to,
         quantity nulls first, avg_cost nulls first, currency nulls first, custodian nulls first,
         deleted_flg) as prev_flag,
         row_number() over (partition by book_id, instrument_id order by effective_from, effective_to,
         quantity nulls first, avg_cost nulls first, currency nulls first, custodian nulls first,
         deleted_flg) as rn
  from h
)
select book_id, instrument_id, effective_from as event_ts,
       case when rn = 1 then 'insert' when deleted_flg = 'Y' then 'delete'
            when prev_flag = 'Y' then 'revive' else 'update' end as event
from e
where effective_from >= timestamp '2026-01-01 00:00:00' and effective_from < timestamp '2026-07-01 00:00:00'
