-- Control rows after adding one per mapped table that has none.
with t as (select distinct target_table, source_table from load_mapping),
highs as (
  select 'acct_source' as source_table, max(coalesce(update_dt, create_dt)) as h
  from acct_source where acct_id is not null
  union all
  select 'holding_source', max(coalesce(update_dt, create_dt))
  from holding_source where book_id is not null and instrument_id is not null
)
select table_name, max_update_dt from load_control
union all
select t.target_table, coalesce(highs.h, timestamp '1900-01-01 00:00:00')
from t left join highs using (source_table)
where t.target_table not in (select table_name from load_control)
