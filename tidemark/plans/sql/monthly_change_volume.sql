-- Account versions opened per month and event kind over the whole history.
with h as (select distinct * from acct_history where effective_from is not null),
e as (
  select *, lag(deleted_flg) over (partition by account_id order by effective_from, effective_to,
         branch_code nulls first, holder_name nulls first, email nulls first, status nulls first,
         tier nulls first, credit_limit nulls first, notes nulls first, deleted_flg) as prev_flag,
         row_number() over (partition by account_id order by effective_from, effective_to,
         branch_code nulls first, holder_name nulls first, email nulls first, status nulls first,
         tier nulls first, credit_limit nulls first, notes nulls first, deleted_flg) as rn
  from h
)
select cast(date_trunc('month', effective_from) as date) as month,
       case when rn = 1 then 'insert' when deleted_flg = 'Y' then 'delete'
            when prev_flag = 'Y' then 'revive' else 'update' end as event,
       count(*) as n
from e group by 1, 2
