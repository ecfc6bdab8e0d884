-- Rows plain key equality adds for captured accounts with a null key.
with cap as (
  select * from acct_source
  where acct_id is null and coalesce(update_dt, create_dt) >
        coalesce((select max(max_update_dt) from load_control where table_name = 'acct_history'),
                 timestamp '1900-01-01 00:00:00')
)
select acct_id as account_id, br_code as branch_code, holder_nm as holder_name, email_addr as email,
       acct_status as status, tier_cd as tier, credit_lim as credit_limit, remarks as notes,
       coalesce(create_dt, update_dt) as effective_from, '2026-07-01 23:59:59.000000' as effective_to,
       'N' as deleted_flg
from cap
union all
select acct_id, br_code, holder_nm, email_addr, acct_status, tier_cd, credit_lim, remarks,
       timestamp '2026-07-02 00:00:00', '9999-12-31 00:00:00.000000', 'Y'
from cap
