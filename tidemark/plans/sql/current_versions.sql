-- Open account versions as stored.
select account_id, branch_code, holder_name, email, status, tier, credit_limit, notes, effective_from,
       strftime(effective_to, '%Y-%m-%d %H:%M:%S.%f') as effective_to, deleted_flg
from acct_history where effective_to = timestamp '9999-12-31 00:00:00'
