-- Size and shape of each account's history.
with h as (select distinct * from acct_history),
e as (
  select *, lag(deleted_flg) over (partition by account_id order by effective_from nulls first,
         effective_to nulls first, branch_code nulls first, holder_name nulls first, email nulls first,
         status nulls first, tier nulls first, credit_limit nulls first, notes nulls first, deleted_flg) as prev_flag
  from h
)
select account_id, count(*) as n_versions,
       count(*) filter (where effective_to = timestamp '9999-12-31 00:00:00') as n_open,
       count(*) filter (where deleted_flg = 'Y') as n_tombstones,
       count(*) filter (where deleted_flg = 'N' and prev_flag = 'Y') as n_revivals,
       min(effective_from) as first_from, max(effective_from) as last_from,
       coalesce(bool_or(effective_to = timestamp '9999-12-31 00:00:00' and deleted_flg = 'N'), false) as live
from e group by account_id
