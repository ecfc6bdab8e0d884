-- Per staged account with exactly one open version: null-safe difference per column.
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
o as (select distinct * from acct_history where effective_to = timestamp '9999-12-31 00:00:00'),
oc as (select account_id from o group by account_id having count(*) = 1),
j as (select s.*, o.branch_code, o.holder_name, o.email, o.status, o.tier, o.credit_limit, o.notes,
             o.deleted_flg
      from s join o on o.account_id = s.acct_id where s.acct_id in (select account_id from oc))
select acct_id as account_id,
  br_code is distinct from branch_code as d_branch_code,
  holder_nm is distinct from holder_name as d_holder_name,
  email_addr is distinct from email as d_email,
  acct_status is distinct from status as d_status,
  tier_cd is distinct from tier as d_tier,
  credit_lim is distinct from credit_limit as d_credit_limit,
  remarks is distinct from notes as d_notes,
  deleted_flg = 'Y' as tombstone,
  (deleted_flg = 'Y' or br_code is distinct from branch_code or holder_nm is distinct from holder_name
   or email_addr is distinct from email or acct_status is distinct from status or tier_cd is distinct from tier
   or credit_lim is distinct from credit_limit or remarks is distinct from notes) as changed
from j
