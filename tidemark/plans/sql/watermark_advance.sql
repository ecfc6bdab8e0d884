-- Control rows after the account batch: greatest staged change time, else the old value.
with w as (
  select coalesce((select max(max_update_dt) from load_control where table_name = 'acct_history'),
                  timestamp '1900-01-01 00:00:00') as w
),
s as (
  select max(coalesce(a.update_dt, a.create_dt)) as h from acct_source a, w
  where a.acct_id is not null and coalesce(a.update_dt, a.create_dt) > w.w
)
select table_name, case when table_name = 'acct_history' then coalesce((select h from s), max_update_dt)
                        else max_update_dt end as max_update_dt
from load_control
union all
select 'acct_history', (select h from s)
where not exists (select 1 from load_control where table_name = 'acct_history')
