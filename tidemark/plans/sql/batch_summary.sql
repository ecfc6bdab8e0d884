-- Counts of each action of the account batch.
with params as (
  select coalesce((select max(max_update_dt) from load_control where table_name = 'acct_history'),
                  timestamp '1900-01-01 00:00:00') as w
),
cap as (select a.*, coalesce(a.update_dt, a.create_dt) as c from acct_source a, params p
        where coalesce(a.update_dt, a.create_dt) > p.w),
ranked as (
  select *, row_number() over (partition by acct_id order by c desc, br_code desc nulls last,
    holder_nm desc nulls last, email_addr desc nulls last, acct_status desc nulls last, tier_cd desc nulls last,
    credit_lim desc nulls last, remarks desc nulls last, create_dt desc nulls last, update_dt desc nulls last) as rn
  from cap where acct_id is not null
),
s as (select * from ranked where rn = 1),
h as (select distinct * from acct_history),
hs as (select account_id, count(*) as n_rows,
              count(*) filter (where effective_to = timestamp '9999-12-31 00:00:00') as n_open
       from h group by account_id),
o as (select h.* from h join hs using (account_id)
      where hs.n_open = 1 and h.effective_to = timestamp '9999-12-31 00:00:00'),
d as (select distinct acct_id from acct_keys where acct_id is not null),
cls as (
  select s.acct_id, o.account_id is not null as one_open, hs.account_id is null as fresh,
         o.deleted_flg = 'Y' as tomb,
         (s.br_code is distinct from o.branch_code or s.holder_nm is distinct from o.holder_name
          or s.email_addr is distinct from o.email or s.acct_status is distinct from o.status
          or s.tier_cd is distinct from o.tier or s.credit_lim is distinct from o.credit_limit
          or s.remarks is distinct from o.notes) as differs
  from s left join hs on hs.account_id = s.acct_id left join o on o.account_id = s.acct_id
),
live_after as (
  select acct_id as k from cls where fresh or (one_open and (tomb or differs))
  union select account_id from o where deleted_flg = 'N'
)
select 'captured_rows' as action, (select count(*) from cap) as n
union all select 'null_key_rows', (select count(*) from cap where acct_id is null)
union all select 'duplicate_rows_dropped', (select count(*) from cap where acct_id is not null) - (select count(*) from s)
union all select 'inserted', (select count(*) from cls where fresh)
union all select 'new_versions', (select count(*) from cls where one_open and (tomb or differs))
union all select 'unchanged', (select count(*) from cls where one_open and not tomb and not differs)
union all select 'closed_by_change', (select count(*) from cls where one_open and (tomb or differs))
union all select 'tombstoned', (select count(*) from live_after where k not in (select acct_id from d))
union all select 'held_keys', (select count(*) from hs where n_open > 1)
