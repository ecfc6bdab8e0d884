-- Keys appearing or vanishing between the key slice, the source and the history.
with sl as (select distinct acct_id as k from acct_keys where acct_id is not null),
src as (select distinct acct_id as k from acct_source where acct_id is not null),
hist as (select distinct account_id as k from acct_history),
live as (select distinct account_id as k from acct_history
         where effective_to = timestamp '9999-12-31 00:00:00' and deleted_flg = 'N')
select 'slice_not_in_source' as kind, (select count(*) from sl where k not in (select k from src)) as n
union all select 'source_not_in_slice', (select count(*) from src where k not in (select k from sl))
union all select 'slice_not_in_history', (select count(*) from sl where k not in (select k from hist))
union all select 'live_not_in_slice', (select count(*) from live where k not in (select k from sl))
union all select 'null_slice_rows', (select count(*) from acct_keys where acct_id is null)
