-- The full account key slice under the history key name.
select acct_id as account_id from acct_keys
