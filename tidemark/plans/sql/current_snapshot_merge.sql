-- Current-state accounts after merging the batch: equals the live open versions of the
-- batch result for keys that had one live open version or got one in the batch.
with params as (
  select timestamp '2026-07-02 00:00:00' as b, timestamp '9999-12-31 00:00:00' as sentinel,
         coalesce((select max(max_update_dt) from load_control where table_name = 'acct_history'),
                  timestamp '1900-01-01 00:00:00') as w
),
cap as (
  select a.*, coalesce(a.update_dt, a.create_dt) as c from acct_source a, params p
  where a.acct_id is not null and coalesce(a.update_dt, a.create_dt) > p.w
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
cur as (select o.* from o where account_id in (select account_id from oc) and deleted_flg = 'N'),
ins as (select s.* from s where not exists (select 1 from h where h.account_id = s.acct_id)),
chg as (
  select s.* from s join o on o.account_id = s.acct_id
  where s.acct_id in (select account_id from oc)
    and (o.deleted_flg = 'Y' or s.br_code is distinct from o.branch_code
      or s.holder_nm is distinct from o.holder_name or s.email_addr is distinct from o.email
      or s.acct_status is distinct from o.status or s.tier_cd is distinct from o.tier
      or s.credit_lim is distinct from o.credit_limit or s.remarks is distinct from o.notes)
),
new_rows as (select * from ins union all select * from chg),
d as (select distinct acct_id from acct_keys where acct_id is not null)
select account_id, branch_code, holder_name, email, status, tier, credit_limit, notes from cur
where account_id not in (select acct_id from new_rows) and account_id in (select acct_id from d)
union all
select acct_id, br_code, holder_nm, email_addr, acct_status, tier_cd, credit_lim, remarks from new_rows
where acct_id in (select acct_id from d)
