-- Runs of touching versions with equal values merged into one version.
with h as (select distinct * from acct_history),
d as (select * from h where effective_from is not null),
l as (
  select *, lag(effective_to) over w as p_to, lag(branch_code) over w as p_branch, lag(holder_name) over w as p_holder,
         lag(email) over w as p_email, lag(status) over w as p_status, lag(tier) over w as p_tier,
         lag(credit_limit) over w as p_limit, lag(notes) over w as p_notes, lag(deleted_flg) over w as p_flag,
         row_number() over w as rn
  from d window w as (partition by account_id order by effective_from, effective_to, branch_code nulls first, holder_name nulls first, email nulls first, status nulls first, tier nulls first, credit_limit nulls first, notes nulls first, deleted_flg)
),
m as (
  select *, case when rn = 1 then 1
                 when effective_from = p_to + interval 1 second
                  and branch_code is not distinct from p_branch and holder_name is not distinct from p_holder
                  and email is not distinct from p_email and status is not distinct from p_status
                  and tier is not distinct from p_tier and credit_limit is not distinct from p_limit
                  and notes is not distinct from p_notes and deleted_flg is not distinct from p_flag then 0
                 else 1 end as starts
  from l
),
r as (select *, sum(starts) over (partition by account_id order by effective_from, effective_to, branch_code nulls first, holder_name nulls first, email nulls first, status nulls first, tier nulls first, credit_limit nulls first, notes nulls first, deleted_flg rows unbounded preceding) as run from m),
g as (
  select account_id, run, min(effective_from) as effective_from,
         arg_max(effective_to, effective_from) as effective_to,
         arg_min(branch_code, effective_from) as branch_code, arg_min(holder_name, effective_from) as holder_name,
         arg_min(email, effective_from) as email, arg_min(status, effective_from) as status,
         arg_min(tier, effective_from) as tier, arg_min(credit_limit, effective_from) as credit_limit,
         arg_min(notes, effective_from) as notes, arg_min(deleted_flg, effective_from) as deleted_flg
  from r group by account_id, run
)
select account_id, branch_code, holder_name, email, status, tier, credit_limit, notes, effective_from,
       strftime(effective_to, '%Y-%m-%d %H:%M:%S.%f') as effective_to, deleted_flg
from g
union all
select account_id, branch_code, holder_name, email, status, tier, credit_limit, notes, effective_from,
       strftime(effective_to, '%Y-%m-%d %H:%M:%S.%f'), deleted_flg
from h where effective_from is null
