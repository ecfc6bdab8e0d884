-- Keys with several open versions: all but the last closed one second before the next.
with h as (select distinct * from acct_history),
o as (select * from h where effective_to = timestamp '9999-12-31 00:00:00'),
multi as (select account_id from o group by account_id having count(*) > 1),
f as (
  select *, lead(effective_from) over w as next_from, row_number() over w as rn,
         count(*) over (partition by account_id) as n
  from o where account_id in (select account_id from multi)
  window w as (partition by account_id order by effective_from nulls first, branch_code nulls first,
               holder_name nulls first, email nulls first, status nulls first, tier nulls first,
               credit_limit nulls first, notes nulls first, deleted_flg nulls first)
)
select account_id, branch_code, holder_name, email, status, tier, credit_limit, notes, effective_from,
       strftime(effective_to, '%Y-%m-%d %H:%M:%S.%f') as effective_to, deleted_flg
from h where not (effective_to = timestamp '9999-12-31 00:00:00' and account_id in (select account_id from multi))
union all
select account_id, branch_code, holder_name, email, status, tier, credit_limit, notes, effective_from,
       strftime(case when rn = n then effective_to else next_from - interval 1 second end,
                '%Y-%m-%d %H:%M:%S.%f'), deleted_flg
from f
