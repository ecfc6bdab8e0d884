-- Live accounts and their credit limit per branch at each month's start.
with months as (
  select unnest(generate_series(timestamp '2015-02-01', timestamp '2026-07-01', interval 1 month)) as t
), ranked as (
  select t, account_id, branch_code, credit_limit, deleted_flg,
         row_number() over (partition by t, account_id order by effective_from desc, effective_to desc,
           (deleted_flg = 'N') desc, branch_code desc nulls last, credit_limit desc nulls last) as place
  from months join (select distinct * from acct_history)
    on effective_from <= t and t < effective_to + interval 1 second
)
select t::date as month, branch_code, count(*) as accounts, sum(credit_limit) as credit_limit
from ranked where place = 1 and deleted_flg = 'N'
group by all
