-- Staged accounts changing each business column.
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
j as (select s.*, o.branch_code, o.holder_name, o.email, o.status, o.tier, o.credit_limit, o.notes
      from s join o on o.account_id = s.acct_id where s.acct_id in (select account_id from oc))
select 'branch_code' as column_name, count(*) filter (where br_code is distinct from branch_code) as keys_changed from j
union all select 'holder_name', count(*) filter (where holder_nm is distinct from holder_name) from j
union all select 'email', count(*) filter (where email_addr is distinct from email) from j
union all select 'status', count(*) filter (where acct_status is distinct from status) from j
union all select 'tier', count(*) filter (where tier_cd is distinct from tier) from j
union all select 'credit_limit', count(*) filter (where credit_lim is distinct from credit_limit) from j
union all select 'notes', count(*) filter (where remarks is distinct from notes) from j
