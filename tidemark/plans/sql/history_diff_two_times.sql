-- Accounts added, removed or changed between two moments, by their live versions.
with h as (select distinct * from acct_history),
a as (select * from h where deleted_flg = 'N' and effective_from <= timestamp '2026-01-01 00:00:00'
      and timestamp '2026-01-01 00:00:00' < effective_to),
b as (select * from h where deleted_flg = 'N' and effective_from <= timestamp '2026-07-01 00:00:00'
      and timestamp '2026-07-01 00:00:00' < effective_to),
a1 as (select * from a where account_id in (select account_id from a group by account_id having count(*) = 1)),
b1 as (select * from b where account_id in (select account_id from b group by account_id having count(*) = 1)),
bad as (select account_id from a group by account_id having count(*) > 1
        union select account_id from b group by account_id having count(*) > 1),
j as (
  select coalesce(a1.account_id, b1.account_id) as account_id, a1.account_id is not null as at1,
         b1.account_id is not null as at2,
         concat_ws(',',
           case when a1.branch_code is distinct from b1.branch_code then 'branch_code' end,
           case when a1.holder_name is distinct from b1.holder_name then 'holder_name' end,
           case when a1.email is distinct from b1.email then 'email' end,
           case when a1.status is distinct from b1.status then 'status' end,
           case when a1.tier is distinct from b1.tier then 'tier' end,
           case when a1.credit_limit is distinct from b1.credit_limit then 'credit_limit' end,
           case when a1.notes is distinct from b1.notes then 'notes' end) as cols
  from a1 full join b1 on a1.account_id = b1.account_id
)
select account_id,
       case when not at1 then 'added' when not at2 then 'removed' else 'changed' end as status,
       case when at1 and at2 then cols else '' end as changed_columns
from j
where account_id not in (select account_id from bad) and (not at1 or not at2 or cols <> '')
