-- Source rows whose change time lies after the batch time.
select 'acct_source' as table_name, coalesce(cast(acct_id as varchar), '') as key_text,
       coalesce(update_dt, create_dt) as change_ts
from acct_source where coalesce(update_dt, create_dt) > timestamp '2026-07-02 00:00:00'
union all
select 'holding_source', coalesce(cast(book_id as varchar), '') || '|' || coalesce(cast(instrument_id as varchar), ''),
       coalesce(update_dt, create_dt)
from holding_source where coalesce(update_dt, create_dt) > timestamp '2026-07-02 00:00:00'
