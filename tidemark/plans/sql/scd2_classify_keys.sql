-- Every account key by history state, staged state against the single open version,
-- and presence in the key slice.
with w as (
  select coalesce((select max(max_update_dt) from load_control where table_name = 'acct_history'),
                  timestamp '1900-01-01 00:00:00') as w
),
cap as (
  select a.*, coalesce(a.update_dt, a.create_dt) as c from acct_source a, w
  where a.acct_id is not null and coalesce(a.update_dt, a.create_dt) > w.w
),
ranked as (
  select *, row_number() over (partition by acct_id order by c desc, br_code desc nulls last,
    holder_nm desc nulls last, email_addr desc nulls last, acct_status desc nulls last, tier_cd desc nulls last,
    credit_lim desc nulls last, remarks desc nulls last, create_dt desc nulls last, update_dt desc nulls last) as rn
  from cap
),
s as (select * from ranked where rn = 1),
h as (select distinct * from acct_history),
o as (select * from h where effective_to = timestamp '9999-12-31 00:00:00'),
hs as (
  select account_id, count(*) as n_rows,
         count(*) filter (where effective_to = timestamp '9999-12-31 00:00:00') as n_open
  from h group by account_id
),
keys as (
  select acct_id as k from acct_source where acct_id is not null
  union select account_id from acct_history
  union select acct_id from acct_keys where acct_id is not null
),
one_open as (select o.* from o join hs using (account_id) where hs.n_open = 1)
select keys.k as account_id,
  case when hs.account_id is null then 'none' when hs.n_open = 0 then 'closed_only'
       when hs.n_open > 1 then 'conflict' when oo.deleted_flg = 'Y' then 'tombstone' else 'live' end as history,
  case when s.acct_id is null then 'no'
       when hs.account_id is null or hs.n_open <> 1 then 'yes'
       when s.br_code is distinct from oo.branch_code or s.holder_nm is distinct from oo.holder_name
         or s.email_addr is distinct from oo.email or s.acct_status is distinct from oo.status
         or s.tier_cd is distinct from oo.tier or s.credit_lim is distinct from oo.credit_limit
         or s.remarks is distinct from oo.notes then 'differs'
       else 'equal' end as staged,
  keys.k in (select acct_id from acct_keys where acct_id is not null) as in_slice
from keys left join hs on hs.account_id = keys.k
left join one_open oo on oo.account_id = keys.k
left join s on s.acct_id = keys.k
