-- Accounts first seen in this batch and already gone from the key slice.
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
oc as (select account_id from o group by account_id having count(*) = 1),
chg as (
  select s.*, o.branch_code, o.holder_name, o.email, o.status, o.tier, o.credit_limit, o.notes,
         o.effective_from as o_from, o.deleted_flg as o_flag
  from s join o on o.account_id = s.acct_id
  where s.acct_id in (select account_id from oc)
)
select acct_id as account_id, coalesce(create_dt, update_dt) as insert_from,
       '2026-07-01 23:59:59.000000' as insert_to, timestamp '2026-07-02 00:00:00' as tombstone_from
from s where not exists (select 1 from acct_history x where x.account_id = s.acct_id)
  and not exists (select 1 from acct_keys k where k.acct_id = s.acct_id)
