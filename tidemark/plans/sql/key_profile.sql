-- Key profile per source and key-slice table.
with a as (
  select 'acct_source' as table_name, count(*) as rows, count(*) filter (where acct_id is null) as null_key_rows,
         (select count(*) from (select distinct * from acct_source)) as distinct_rows
  from acct_source
  union all
  select 'acct_keys', count(*), count(*) filter (where acct_id is null),
         (select count(*) from (select distinct * from acct_keys)) from acct_keys
  union all
  select 'holding_source', count(*), count(*) filter (where book_id is null or instrument_id is null),
         (select count(*) from (select distinct * from holding_source)) from holding_source
  union all
  select 'holding_keys', count(*), count(*) filter (where book_id is null or instrument_id is null),
         (select count(*) from (select distinct * from holding_keys)) from holding_keys
),
k as (
  select 'acct_source' as table_name, count(*) as distinct_keys, count(*) filter (where n > 1) as g,
         coalesce(sum(n) filter (where n > 1), 0) as r
  from (select acct_id, count(*) as n from acct_source where acct_id is not null group by acct_id)
  union all
  select 'acct_keys', count(*), count(*) filter (where n > 1), coalesce(sum(n) filter (where n > 1), 0)
  from (select acct_id, count(*) as n from acct_keys where acct_id is not null group by acct_id)
  union all
  select 'holding_source', count(*), count(*) filter (where n > 1), coalesce(sum(n) filter (where n > 1), 0)
  from (select book_id, instrument_id, count(*) as n from holding_source
        where book_id is not null and instrument_id is not null group by book_id, instrument_id)
  union all
  select 'holding_keys', count(*), count(*) filter (where n > 1), coalesce(sum(n) filter (where n > 1), 0)
  from (select book_id, instrument_id, count(*) as n from holding_keys
        where book_id is not null and instrument_id is not null group by book_id, instrument_id)
)
select a.table_name, a.rows, a.null_key_rows, k.distinct_keys, k.g as duplicate_key_groups,
       cast(k.r as bigint) as duplicate_key_rows, a.rows - a.distinct_rows as exact_repeat_rows
from a join k using (table_name)
