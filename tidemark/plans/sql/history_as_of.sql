-- Account versions live at 2025-01-01.
select account_id, branch_code, holder_name, email, status, tier, credit_limit, notes, effective_from,
       strftime(effective_to, '%Y-%m-%d %H:%M:%S.%f') as effective_to, deleted_flg
from (select distinct * from acct_history)
where deleted_flg = 'N' and effective_from <= timestamp '2025-01-01 00:00:00'
  and timestamp '2025-01-01 00:00:00' < effective_to
